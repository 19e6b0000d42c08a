"""Judge page URLs by rules and, where none applies, by the link graph.

Trust is a personalised PageRank from hosts with allowed pages along their
links, as a share of the PageRank that a host gathers from everywhere. Distrust
runs against the links from blocked hosts: it is the chance that a reader who
follows a host's links ends up at a blocked one. Both are shares, so they mean
the same in a table of any size. A host is blocked if its distrust reaches a
threshold and exceeds its trust.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.tables import corpus_table, written

#: A host suffix, the beginning of a path, and the verdict for pages under both.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DAMPING = 0.85
#: Distrust that blocks a host. One whose links all lead to blocked hosts has 0.85.
LEAST_DISTRUST = 0.5
#: The walks go on until no share changes by more than this.
SETTLED = 1e-3


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _rule(host: str, path: str) -> Column:
    """The longest rule that fits, as (rule, verdict, whether it covers whole hosts)."""
    order = sorted(RULES, key=lambda rule: -len(rule[0] + rule[1]))
    chosen = F.lit(None).cast("struct<rule:string,verdict:string,whole:boolean>")
    for suffix, start, verdict in reversed(order):
        fits = ((F.col(host) == suffix) | F.col(host).endswith(f".{suffix}")) & F.col(path).startswith(start)
        found = F.struct(F.lit(suffix + start).alias("rule"), F.lit(verdict).alias("verdict"), F.lit(start == "/").alias("whole"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """How often pages of one host link to another: origin, target, links."""
    addresses = F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'<>\s]+)"""), F.lit(1))
    # Most pages link within their host; they are settled without the pattern.
    linked = pages.where(F.col("html").contains("//")).select(F.col("host").alias("origin"), F.explode(addresses).alias("target"))
    return linked.select("origin", lower_ascii(F.col("target")).alias("target")).where("origin <> '' AND origin <> target").groupBy("origin", "target").agg(F.count("*").alias("links"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust, from 0 to 1, of every host that has links or is a seed.

    ``links`` holds (origin, target, links) and ``seeds`` (host, kind) with kind 1
    for trusted and -1 for blocked hosts, whose distrust is 1. A reader stays
    at a blocked host and goes on from any other with the chance ``DAMPING``."""
    blocked = seeds.where("kind = -1").select(F.col("host").alias("origin"))
    out = links.groupBy("origin").agg(F.sum("links").alias("all"))
    shares = links.join(out, "origin").select("origin", "target", (F.col("links") / F.col("all") * DAMPING).alias("share"))
    back = shares.join(blocked, "origin", "left_anti").select(F.lit(-1).alias("kind"), F.col("target").alias("host"), F.col("origin").alias("next"), "share")
    edges = written(shares.select(F.lit(1).alias("kind"), F.col("origin").alias("host"), F.col("target").alias("next"), "share").unionByName(back), "host-edges")
    # Forwards, every host starts a walk of its own, and those of trusted hosts also count as trust.
    hosts = links.select(F.explode(F.array("origin", "target")).alias("host")).distinct().selectExpr("1 kind", "host", "0D mass", "1D whole")
    first = F.when(F.col("kind") == 1, 0.0).otherwise(1.0)
    sources = seeds.select("kind", "host", F.lit(1.0).alias("mass"), first.alias("whole"))
    lone = seeds.where("kind = 1").join(hosts.select("host"), "host", "left_anti").selectExpr("1 kind", "host", "0D mass", "1D whole")
    start = written(hosts.unionByName(sources).unionByName(lone).groupBy("kind", "host").agg(F.sum("mass").alias("mass"), F.sum("whole").alias("whole")), "host-seeds")
    share = F.when(F.col("kind") == 1, F.col("mass") / F.col("whole")).otherwise(F.col("mass"))
    ranks = start
    for _ in range(0 if edges.isEmpty() else math.ceil(math.log(SETTLED, DAMPING))):
        moved = ranks.join(edges, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("mass") * F.col("share")).alias("mass"), (F.col("whole") * F.col("share")).alias("whole"), F.lit(0.0).alias("before"))
        before = ranks.select("kind", "host", F.lit(0.0).alias("mass"), F.lit(0.0).alias("whole"), share.alias("before"))
        steps = start.withColumn("before", F.lit(0.0)).unionByName(moved).unionByName(before)
        ranks = written(steps.groupBy("kind", "host").agg(*[F.sum(name).alias(name) for name in ("mass", "whole", "before")]), "host-ranks")
        if ranks.agg(F.max(F.abs(share - F.col("before")))).head()[0] <= SETTLED * (1 - DAMPING):
            break
    side = lambda kind: F.max(F.when(F.col("kind") == kind, share).otherwise(0.0))
    return ranks.groupBy("host").agg(side(1).alias("trust"), side(-1).alias("distrust"))


def judge_urls(pages: DataFrame) -> DataFrame:
    """Host, path, rule and verdict of every page's URL.

    A null URL or one without ``://`` has an empty host and path and is allowed,
    as is a host without links. A null html has no links. One row
    comes back per input row; other columns play no part."""
    url = F.coalesce("url", F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    parsed = pages.select("page_id", "html", lower_ascii(F.regexp_extract(url, pattern, 1)).alias("host"), F.regexp_extract(url, pattern, 2).alias("path"))
    ruled = parsed.withColumn("found", _rule("host", "path"))
    per_host = ruled.where("host <> ''").groupBy("host").agg(
        F.max(F.expr("found.verdict = 'block' AND found.whole")).alias("blocked"), F.max(F.expr("found.verdict = 'allow'")).alias("allowed")
    )
    # A host with both kinds of pages speaks for neither side.
    kind = F.when(F.col("allowed") & ~F.coalesce("blocked", F.lit(False)), 1).when(F.col("blocked") & ~F.coalesce("allowed", F.lit(False)), -1)
    seeds = per_host.select("host", kind.alias("kind")).where("kind IS NOT NULL")
    distrusted = spread(host_links(parsed), seeds).where((F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust"))).select("host", F.lit("block").alias("spread"))
    judged = ruled.drop("html").join(distrusted, "host", "left")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "spread", F.lit("allow")).alias("verdict"))


def url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for every page's URL."""
    return judge_urls(corpus_table(spark, base_dir, "pages"))
