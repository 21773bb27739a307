"""Column expressions shared by the loaders, the two warehouse layers and the reports.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters stripped from both ends of a landed cell before it is parsed.
WHITESPACE = " \t\r\n"

# Shapes of a landed cell, white space around it included: a missing value (nothing or `NA`),
# a plain decimal number, a whole number, and a month/day/year date with one or two digit
# month and day and a four digit year. One match tells a cell's shape, so it need not be
# stripped first, which costs several times as much.
_AROUND = r"[ \t\r\n]*+"
MISSING_TEXT = rf"^{_AROUND}(?:NA)?+{_AROUND}\z"
DECIMAL_TEXT = rf"^{_AROUND}[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++){_AROUND}\z"
INTEGER_TEXT = rf"^{_AROUND}[+-]?+[0-9]++{_AROUND}\z"
MDY_DATE_TEXT = rf"^{_AROUND}[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{_AROUND}\z"

# Exact type for summing money: every landed amount has at most four decimals,
# so the sum is exact and independent of the order rows are added in.
MONEY_SUM_TYPE = DecimalType(18, 4)


def stripped(c: Column | str) -> Column:
    """The cell with surrounding white space removed."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def is_missing(c: Column | str) -> Column:
    """True when the cell is null, empty or a missing-value token."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | c.rlike(MISSING_TEXT)


def exact_text(c: str) -> Column:
    """The cell's exact text, or null when it is missing.

    A missing cell is empty or begins with white space or an N, so most cells are told by
    comparing their first character and need no pattern match.
    """
    cell = F.col(c)
    present = (cell >= "O") | ((cell >= "!") & (cell < "N"))
    return F.when(present | ~cell.rlike(MISSING_TEXT), cell)


def parse_mdy_date(c: Column | str) -> Column:
    """Month/day/year cell to a date; null unless it is a real calendar date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(MDY_DATE_TEXT), F.try_to_date(stripped(c), "M/d/yyyy"))


def parse_int(c: Column | str) -> Column:
    """Whole-number cell to int; null when it is not one or does not fit."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """Plain decimal cell to double; null when it is not one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def hash_key(c: Column | str) -> Column:
    """Integer key of a text: the first 15 hex digits of its MD5, read in base 16.

    Fits a signed 64-bit integer and can be recomputed by any engine with MD5.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.conv(F.substring(F.md5(c), 1, 15), 16, 10).cast("bigint")


def md5_key(c: Column | str) -> Column:
    """Text key of a text: the lower-case hex MD5 of its UTF-8 bytes."""
    c = F.col(c) if isinstance(c, str) else c
    return F.md5(c)


def joined_text(*cols: str) -> Column:
    """Columns joined with no separator; null if any part is null."""
    return F.concat(*[F.col(c) for c in cols])


def half_up(c: Column | str, precision: int, scale: int) -> Column:
    """Round half up to `scale` places and store as decimal(precision, scale)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, scale).cast(DecimalType(precision, scale))


def round2_half_even(c: Column) -> Column:
    """Round to two places, halves to even, applied to the value times 100."""
    return F.rint(c * 100) / 100


def money_sum(c: Column | str) -> Column:
    """Exact sum of an amount column, returned as double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(MONEY_SUM_TYPE)).cast("double")


def money_total(c: Column | str) -> Column:
    """Like money_sum, but 0 rather than null when there is nothing to add."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values of an amount column, from its exact sum."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(money_sum(c), F.count(c).cast("double"))


def weekday_monday0(c: Column | str) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    c = F.col(c) if isinstance(c, str) else c
    return F.weekday(c)


def hour_of_time_text(c: Column | str) -> Column:
    """Hour of an H:mm or HH:mm text; null when it is not such a time."""
    c = F.col(c) if isinstance(c, str) else c
    return F.hour(F.try_to_timestamp(c, F.lit("H:mm")))


def month_day_key(c: Column | str) -> Column:
    """Month and day of a date as one integer, month * 100 + day."""
    c = F.col(c) if isinstance(c, str) else c
    return F.month(c) * 100 + F.dayofmonth(c)
