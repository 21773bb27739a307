"""Judging page URLs by rules for hosts and paths, and by the link graph between hosts.

A URL that no rule fits is judged by its host's personalised PageRank. Trust is what a walk
that started at allowed pages brings to the host; distrust runs against the links, from
blocked pages back to those who link to them. Ranks are read from the host's side: its
distrust is the chance that someone who starts there and follows links, stopping with some
probability at each step, comes to blocked pages. So it doesn't shrink when thousands of
hosts link to one blocked host, and pages that link to no other host count in its favour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch

DAMPING = 0.85

# Ranks are final when all further rounds together could add no more than this to any host.
TOLERANCE = 0.005

# A host is blocked when it gets more distrust than trust, and more than this part of what
# a host has by itself whose pages are all blocked.
MIN_DISTRUST = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINKS = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host, then path from its first /) that fits, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(slash + rest))
        chosen = F.when(fits, rule).otherwise(chosen)
    return chosen


def foreign_links(html: Column, host: Column) -> Column:
    """The other hosts that a page links to, one entry for each link."""
    targets = F.transform(F.regexp_extract_all(html, F.lit(_LINKS), 1), lambda t: F.translate(t, _UPPER, _LOWER))
    return F.coalesce(F.filter(targets, lambda t: t != host), F.array().cast("array<string>"))


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts: (source, target, links). `pages` has host and html."""
    links = pages.where("host <> ''").select(
        F.col("host").alias("source"), F.explode(foreign_links(F.col("html"), F.col("host"))).alias("target")
    )
    return links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def propagate(edges: DataFrame, seeds: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """What reaches each host (host, rank) from seeds along the edges, until it hardly changes.

    `seeds` has host, seed, barrier and idle. A host gets its seed and the damped mean of what
    the sources of its edges have, `idle` edges that bring nothing included. A source passes on
    less by its `barrier`, from 0 to 1. Each round adds what one more link carries.
    """
    taken = edges.groupBy("target").agg(F.sum("links").alias("links_taken"))
    total = F.col("links_taken") + F.coalesce("idle", F.lit(0))
    passed = 1 - F.coalesce("barrier", F.lit(0.0))
    shares = scratch.save(
        edges.join(taken, "target").join(seeds.select(F.col("host").alias("target"), "idle"), "target", "left")
        .join(seeds.select(F.col("host").alias("source"), "barrier"), "source", "left")
        .select("source", "target", (F.col("links") / total * passed).alias("share")).where("share > 0"),
        f"{name}-shares",
    )
    flow = scratch.save(seeds.where("seed > 0").select("host", F.col("seed").cast("double").alias("rank")), f"{name}-0")
    ranks, number = flow, 0
    while (flow.agg(F.max("rank")).first()[0] or 0.0) * DAMPING / (1 - DAMPING) > TOLERANCE:
        number += 1
        moved = flow.join(shares, F.col("host") == F.col("source")).groupBy(F.col("target").alias("host"))
        flow = scratch.save(moved.agg((DAMPING * F.sum(F.col("rank") * F.col("share"))).alias("rank")), f"{name}-{number}")
        ranks = scratch.save(ranks.union(flow).groupBy("host").agg(F.sum("rank").alias("rank")), f"{name}-ranks-{number}")
        scratch.drop(f"{name}-{number - 1}", f"{name}-ranks-{number - 1}")
    return ranks


def judge_pages(pages: DataFrame, rules: dict[str, str], scratch: Scratch, id_column: str = "page_id",
                url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Host, path, fitting rule and verdict (allow or block) of every page row.

    `rules` maps a host and path such as "example.net/en/" to allow or block; the longest one
    that fits the URL decides. Also returns the `trust` and `distrust` of the host. A URL
    that is null or has no :// has an empty host and path; without a host nothing can be held
    against a page, so it is allowed. So is a host that no distrust reaches. Repeated rows
    are judged alike, and links on each of them count.
    """
    host, path = host_of(F.col(url_column)), path_of(F.col(url_column))
    placed = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"),
                          F.col(html_column).alias("html"))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else None
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = placed.withColumn("rule", rule).withColumn(
        "ruling", F.element_at(verdicts, F.col("rule")) if rules else F.lit(None).cast("string")
    )
    edges = scratch.save(host_edges(placed), "edges")
    # A host is a seed by the share of its pages that rules allow or block.
    seeds = scratch.save(
        ruled.where("host <> ''").groupBy("host").agg(
            *(F.avg((F.coalesce("ruling", F.lit("")) == v).cast("int")).alias(v) for v in ("allow", "block")),
            F.count_if(F.size(foreign_links(F.col("html"), F.col("host"))) == 0).alias("silent"),
        ), "seeds"
    )
    reversed_edges = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    # Blocked pages pass no trust on, and allowed ones no distrust.
    allowed = seeds.select("host", F.col("allow").alias("seed"), F.col("block").alias("barrier"), F.lit(0).alias("idle"))
    blocked = seeds.select("host", F.col("block").alias("seed"), F.col("allow").alias("barrier"), F.col("silent").alias("idle"))
    trust = propagate(edges, allowed, scratch, "trust")
    distrust = propagate(reversed_edges, blocked, scratch, "distrust")
    hosts = scratch.save(
        trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full"),
        "hosts",
    )
    judged = ruled.drop("html").join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = (F.col("distrust") > F.col("trust")) & (F.col("distrust") > MIN_DISTRUST)
    return judged.select(
        F.col("id").alias(id_column), "host", "path", "rule",
        F.coalesce("ruling", F.when(by_host, "block").otherwise("allow")).alias("verdict"), "trust", "distrust",
    )
