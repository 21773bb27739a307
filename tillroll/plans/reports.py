"""Sales reports over typed sales lines.

Every function takes the loadable lines (see `tillroll.sources.feed.valid_lines`) or
those lines tagged with holidays, and returns a lazy DataFrame. Conventions shared by
all reports:

* sales is the sum of `total`; money is summed exactly (as decimal) and returned as
  double, so a figure does not depend on the order rows are added in;
* transactions are distinct `invoice_id` values;
* averages are per line, nulls skipped;
* lines with a null group key are left out.

Every grouped report is one partial/final hash aggregate: map tasks combine their rows
per group before the shuffle, so a hot group (one store with a tenth of the lines)
costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    MONEY_SUM_TYPE,
    exact_mean,
    hour_of_time_text,
    money_total,
    round2_half_even,
    weekday_monday0,
)
from tillroll.operators.quantiles import box_stats
from tillroll.operators.relational import complete_grid, share_of_total, top_k
from tillroll.session import ensure_checkpoint_dir


def _not_null(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def _transactions():
    return F.count_distinct("invoice_id").cast("bigint").alias("transactions")


def _quantity(name: str = "total_quantity"):
    return F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias(name)


def sales_kpis(lines: DataFrame) -> DataFrame:
    """Headline figures: total sales, transactions, average rating, average line
    total and total quantity, as one row."""
    return lines.agg(
        money_total("total").alias("total_sales"),
        _transactions(),
        exact_mean("rating").alias("avg_rating"),
        exact_mean("total").alias("avg_transaction"),
        _quantity(),
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales, transactions and quantity per month of the year, years pooled."""
    with_month = _not_null(lines, ["date"]).withColumn("month", F.month("date"))
    return with_month.groupBy("month").agg(money_total("total").alias("total_sales"), _transactions(), _quantity())


def monthly_branch_sales(lines: DataFrame) -> DataFrame:
    """Sales, transactions and quantity per (year, month, branch), years kept apart."""
    keyed = _not_null(lines, ["date", "branch"]).withColumns({"year": F.year("date"), "month": F.month("date")})
    return keyed.groupBy("year", "month", "branch").agg(
        money_total("total").alias("total_sales"), _transactions(), _quantity()
    )


def _branch_figures(lines: DataFrame) -> DataFrame:
    return lines.groupBy("branch", "city").agg(
        money_total("total").alias("total_sales"),
        exact_mean("total").alias("avg_transaction"),
        _transactions(),
        exact_mean("rating").alias("avg_rating"),
    )


def _every_pair(figures: DataFrame, keys: list[str], fills: dict) -> DataFrame:
    """Figures of every pair of known keys, from those of the pairs that occur.

    `figures` has rows with a null key too, as their other key is a known one. It is stored,
    so that the lines behind it are read once for the figures and both lists of keys.
    """
    ensure_checkpoint_dir(figures.sparkSession)
    figures = figures.checkpoint()
    domains = [_not_null(figures, [k]).select(k).distinct() for k in keys]
    return complete_grid(_not_null(figures, keys), domains, keys, fills)


def _round_branch(df: DataFrame) -> DataFrame:
    return df.select(
        "branch",
        "city",
        round2_half_even(F.col("total_sales")).alias("total_sales"),
        round2_half_even(F.col("avg_transaction")).alias("avg_transaction"),
        "transactions",
        round2_half_even(F.col("avg_rating")).alias("avg_rating"),
    )


def branch_performance(lines: DataFrame, observed: bool = True) -> DataFrame:
    """Per (branch, city): sales, average line total, transactions, average rating,
    rounded to two places (halves to even).

    With `observed=False` every pair of a known branch and a known city is listed,
    empty pairs with zero sales and transactions and no averages.
    """
    keys = ["branch", "city"]
    if observed:
        return _round_branch(_branch_figures(_not_null(lines, keys)))
    return _round_branch(_every_pair(_branch_figures(lines), keys, {"total_sales": 0.0, "transactions": 0}))


def branch_sales_share(lines: DataFrame) -> DataFrame:
    """Each branch's sales and its percentage of all sales."""
    per_branch = (
        _not_null(lines, ["branch"])
        .groupBy("branch")
        .agg(F.coalesce(F.sum(F.col("total").cast(MONEY_SUM_TYPE)), F.lit(0)).alias("_exact"))
        .withColumn("total_sales", F.col("_exact").cast("double"))
    )
    return share_of_total(per_branch, "total_sales", "_exact").select("branch", "total_sales", "share_pct")


def _product_sales(lines: DataFrame) -> DataFrame:
    return (
        _not_null(lines, ["product_line"])
        .groupBy("product_line")
        .agg(money_total("total").alias("total_sales"))
    )


def top_product_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """The n product lines with the most sales; ties go to the smaller name."""
    best = top_k(_product_sales(lines), "total_sales", n, "product_line")
    return best.select(F.col("rank").cast("int"), "product_line", "total_sales")


def top_product_share(lines: DataFrame, n: int = 5) -> DataFrame:
    """Each top-n product line's percentage of the top n's combined sales."""
    best = top_product_lines(lines, n).withColumn("_exact", F.col("total_sales").cast("decimal(38,4)"))
    return share_of_total(best, "total_sales", "_exact").select("product_line", "total_sales", "share_pct")


def product_margin(lines: DataFrame) -> DataFrame:
    """Per product line: sales, gross income and income as a percentage of sales
    (null when sales are 0), highest margin first."""
    per_line = (
        _not_null(lines, ["product_line"])
        .groupBy("product_line")
        .agg(money_total("total").alias("total_sales"), money_total("gross_income").alias("gross_income"))
    )
    with_margin = per_line.withColumn(
        "margin_pct",
        F.when(F.col("total_sales") != 0, F.lit(100.0) * F.col("gross_income") / F.col("total_sales")),
    )
    return with_margin.orderBy(F.col("margin_pct").desc_nulls_last(), "product_line")


def _segment_figures(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_type", "gender").agg(
        _transactions(), money_total("total").alias("total_sales"), exact_mean("rating").alias("avg_rating")
    )


def customer_segments(lines: DataFrame) -> DataFrame:
    """Per (customer_type, gender) that occurs: transactions, sales, average rating."""
    return _segment_figures(_not_null(lines, ["customer_type", "gender"]))


def customer_segments_all(lines: DataFrame) -> DataFrame:
    """Customer segment figures for every type and gender pair, empty ones included."""
    grid = _every_pair(_segment_figures(lines), ["customer_type", "gender"], {"transactions": 0, "total_sales": 0.0})
    return grid.select("customer_type", "gender", "transactions", "total_sales", "avg_rating")


def spend_box_stats(lines: DataFrame) -> DataFrame:
    """Box statistics of all line totals."""
    return box_stats(lines, [], "total")


def customer_spend_distribution(lines: DataFrame) -> DataFrame:
    """Box statistics of line totals per (customer_type, gender) that occurs."""
    return box_stats(_not_null(lines, ["customer_type", "gender"]), ["customer_type", "gender"], "total")


def sales_time_features(lines: DataFrame) -> DataFrame:
    """Add month (1-12), weekday (Monday 0) and hour of day (null if the time text
    is not H:mm) to each line."""
    return lines.withColumns(
        {
            "month": F.month("date"),
            "weekday": weekday_monday0("date"),
            "hour": hour_of_time_text("time"),
        }
    )


# ---- holiday reports: input is tagged lines (is_holiday, holiday_name) ----


def holiday_row_count(tagged: DataFrame) -> DataFrame:
    """Number of sales lines dated on a holiday (lines, not days)."""
    return tagged.agg(F.count_if("is_holiday").cast("bigint").alias("holiday_rows"))


def holiday_dates(tagged: DataFrame) -> DataFrame:
    """Distinct holiday dates with sales, with the holiday's name, by date."""
    return tagged.filter("is_holiday").select("date", "holiday_name").distinct().orderBy("date")


def holiday_summary(tagged: DataFrame) -> DataFrame:
    """Per holiday flag: sales, average line total, transactions, quantity, rating."""
    return tagged.groupBy("is_holiday").agg(
        money_total("total").alias("total_sales"),
        exact_mean("total").alias("avg_transaction"),
        _transactions(),
        _quantity(),
        exact_mean("rating").alias("avg_rating"),
    )


def holiday_sales_share(tagged: DataFrame) -> DataFrame:
    """Holiday and ordinary days as percentages of all sales."""
    per_flag = (
        tagged.groupBy("is_holiday")
        .agg(F.coalesce(F.sum(F.col("total").cast(MONEY_SUM_TYPE)), F.lit(0)).alias("_exact"))
        .withColumn("total_sales", F.col("_exact").cast("double"))
    )
    return share_of_total(per_flag, "total_sales", "_exact").select("is_holiday", "total_sales", "share_pct")


def holiday_spend_distribution(tagged: DataFrame) -> DataFrame:
    """Box statistics of line totals on holidays versus other days."""
    return box_stats(tagged, ["is_holiday"], "total")


def _trading_days(tagged: DataFrame) -> DataFrame:
    # The flag is a function of the date, so distinct dates carry it; one shuffle on
    # date instead of a distinct count per flag.
    return _not_null(tagged, ["date"]).select("date", "is_holiday").distinct()


def trading_day_counts(tagged: DataFrame) -> DataFrame:
    """Distinct trading days, holiday trading days and ordinary trading days."""
    return _trading_days(tagged).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_days"),
        F.count_if("is_holiday").cast("bigint").alias("holiday_days"),
        F.count_if(~F.col("is_holiday")).cast("bigint").alias("normal_days"),
    )


def holiday_daily_rates(tagged: DataFrame) -> DataFrame:
    """Per holiday flag: totals and per-trading-day rates of sales, transactions and
    items sold. Only the flags that occur are listed."""
    totals = tagged.groupBy("is_holiday").agg(
        money_total("total").alias("total_sales"),
        _transactions(),
        _quantity("items_sold"),
        exact_mean("rating").alias("avg_rating"),
    )
    days = _trading_days(tagged).groupBy("is_holiday").agg(F.count(F.lit(1)).cast("bigint").alias("days"))
    joined = totals.join(days, "is_holiday", "left")

    def per_day(c: str):
        return F.try_divide(F.col(c).cast("double"), F.col("days").cast("double"))

    return joined.select(
        "is_holiday",
        "total_sales",
        "transactions",
        "items_sold",
        "avg_rating",
        "days",
        per_day("total_sales").alias("sales_per_day"),
        per_day("transactions").alias("transactions_per_day"),
        per_day("items_sold").alias("items_per_day"),
    )


def holiday_comparison(tagged: DataFrame) -> DataFrame:
    """Per holiday name: mean line total, quantity and rating, highest mean total first."""
    return (
        tagged.filter("is_holiday")
        .groupBy("holiday_name")
        .agg(
            exact_mean("total").alias("avg_total"),
            F.avg("quantity").alias("avg_quantity"),
            exact_mean("rating").alias("avg_rating"),
        )
        .orderBy(F.col("avg_total").desc_nulls_last(), "holiday_name")
    )


# ---- data-quality reports ----


def late_line_report(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, lines dated before the file's business day, and the
    greatest lateness in days (0 if none). The business day is the YYYYMMDD date in
    the file name."""
    business_day = F.try_to_date(F.regexp_extract("batch_id", r"(\d{8})", 1), "yyyyMMdd")
    late_days = F.datediff(F.col("_business_day"), F.col("date"))
    return (
        lines.withColumn("_business_day", business_day)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_if(late_days > 0).cast("bigint").alias("late_lines"),
            F.coalesce(F.max(F.when(late_days > 0, late_days)), F.lit(0)).cast("int").alias("max_late_days"),
        )
    )


def invoice_date_conflicts(lines: DataFrame) -> DataFrame:
    """Invoices whose lines carry more than one date."""
    return (
        lines.groupBy("invoice_id")
        .agg(
            F.count_distinct("date").cast("bigint").alias("dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
        .filter(F.col("dates") >= 2)
    )


def branch_city_conflicts(lines: DataFrame) -> DataFrame:
    """Per (branch, city) with its line count, for branches reporting several cities."""
    pairs = _not_null(lines, ["branch", "city"]).groupBy("branch", "city").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    conflicted = pairs.groupBy("branch").agg(F.count(F.lit(1)).alias("_cities")).filter(F.col("_cities") >= 2)
    return pairs.join(conflicted.select("branch"), "branch", "left_semi")


def approx_invoice_counts(lines: DataFrame, log2_size: int = 14) -> DataFrame:
    """Approximate distinct invoices per (year, month, branch).

    A group's sketch lists its first invoices almost exactly and turns into 2**`log2_size`
    HyperLogLog registers as it grows, with a relative standard deviation of about 0.8 %.
    So small groups are not off by one for want of registers, as with registers alone.
    """
    keyed = _not_null(lines, ["date", "branch"]).withColumns({"year": F.year("date"), "month": F.month("date")})
    return keyed.groupBy("year", "month", "branch").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("invoice_id", log2_size)).cast("double").alias("transactions_estimate")
    )


def approx_spend_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of line totals per branch (rank error about n/accuracy);
    state is a bounded quantile summary per group."""
    q = F.percentile_approx("total", [0.25, 0.5, 0.75], accuracy)
    return (
        _not_null(lines, ["branch", "total"])
        .groupBy("branch")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select("branch", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )


def product_line_pairs(lines: DataFrame) -> DataFrame:
    """Product lines bought together on an invoice, and how much more often than by chance.

    Invoices are first counted by the set of product lines they hold. There are far fewer
    such sets than invoices, and only they are spread into pairs.
    """
    baskets = (
        lines.groupBy("invoice_id").agg(F.array_sort(F.collect_set("product_line")).alias("held"))
        .groupBy("held").agg(F.count(F.lit(1)).alias("n"))
    )
    singles = baskets.select(F.explode("held").alias("line"), "n").groupBy("line").agg(F.sum("n").alias("n"))
    firsts = baskets.select("held", "n", F.posexplode("held").alias("at", "line_a"))
    pairs = firsts.select("line_a", F.explode(F.expr("slice(held, at + 2, size(held))")).alias("line_b"), "n")
    together = pairs.groupBy("line_a", "line_b").agg(F.sum("n").alias("invoices"))
    a = singles.select(F.col("line").alias("line_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("line").alias("line_b"), F.col("n").alias("n_b"))
    total = baskets.agg(F.sum("n").cast("double").alias("n_all"))
    both = F.col("invoices").cast("double")
    return together.join(a, "line_a").join(b, "line_b").crossJoin(F.broadcast(total)).select(
        "line_a", "line_b", "invoices",
        (100 * both / F.col("n_all")).alias("support_pct"),
        (100 * both / F.col("n_a")).alias("a_to_b_pct"),
        (100 * both / F.col("n_b")).alias("b_to_a_pct"),
        (both * F.col("n_all") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def holiday_sales_uplift(tagged: DataFrame, weeks: int = 4) -> DataFrame:
    """Per holiday name: sales on its dates against what ordinary days of the same weekday,
    up to `weeks` weeks before and after, let expect.

    The lines are reduced to one row per date before dates are compared. A holiday date
    without any such ordinary day counts in `dates` only.
    """
    daily = _not_null(tagged, ["date"]).groupBy("date", "is_holiday", "holiday_name").agg(
        F.coalesce(F.sum(F.col("total").cast(MONEY_SUM_TYPE)), F.lit(0)).alias("sales")
    )
    holidays = daily.where("is_holiday").select("date", "holiday_name", F.col("sales").alias("actual"))
    near = holidays.select("date", F.explode(F.array(
        *(F.date_add("date", 7 * week) for week in range(-weeks, weeks + 1) if week)
    )).alias("near"))
    ordinary = daily.where(~F.col("is_holiday")).select(F.col("date").alias("near"), "sales")
    expected = near.join(ordinary, "near").groupBy("date").agg(
        (F.sum("sales").cast("double") / F.count("sales")).alias("expected")
    )
    compared = F.col("expected").isNotNull()
    per_name = holidays.join(expected, "date", "left").groupBy("holiday_name").agg(
        F.count(F.lit(1)).alias("dates"), F.count_if(compared).alias("compared_dates"),
        F.sum(F.when(compared, F.col("actual"))).cast("double").alias("actual_sales"),
        F.sum("expected").alias("expected_sales"),
    )
    gain = F.col("actual_sales") - F.col("expected_sales")
    return per_name.withColumn("uplift_pct", F.try_divide(100 * gain, F.col("expected_sales")))
