"""Allow or block pages by their url: stated rules first, then the host's standing.

A host's standing spreads over the link graph. Trust starts at hosts whose pages the
rules allow and follows links, as in personalised PageRank; distrust starts at hosts
whose pages they block and goes against the links, to the hosts that point there, by
the share of their pages' links that do. A host is blocked when its distrust exceeds
its trust by ``MARGIN``; a single link from a large host does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import cut_lineage

#: (verdict, host with subdomains, start of the path); the longest match decides.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Share of a host's score that comes over links, and the change at which it is settled.
DAMPING, SETTLED = 0.85, 0.001
MARGIN = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hosts of absolute and protocol-relative links.
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for null and urls without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_column(rules: list[tuple[str, str, str]], value: int | None = None) -> Column:
    """The longest rule that fits columns host and path, or its verdict; else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        _, host, path = rule
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        out = F.when(fits, rule[value] if value is not None else host + path).otherwise(out)
    return out


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host`` and ``score``: 1 - DAMPING of the seed's score plus DAMPING of what the
    links (``source``, ``target``, ``share``) bring, over 1 - DAMPING, so that a host
    without links keeps its seed's score. Steps go on until the scores are settled, which
    they always are in the end: the shares that leave a host, or those that reach it, add
    up to one at most, so each step damps the change. Every step is checkpointed."""
    scores = cut_lineage(seeds.select("host", F.col("seed").alias("score")))
    while True:
        brought = (links.join(scores, links.source == scores.host)
                   .groupBy(F.col("target").alias("host")).agg(F.sum(F.col("share") * F.col("score")).alias("brought")))
        new = cut_lineage(seeds.join(brought, "host", "full")
                          .select("host", (F.coalesce("seed", F.lit(0.0)) + DAMPING * F.coalesce("brought", F.lit(0.0))).alias("score")))
        change = (new.join(scores.withColumnRenamed("score", "before"), "host", "left")
                  .agg(F.max(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))))).first()[0])
        scores = new
        if (change or 0) < SETTLED:
            return scores


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, the ``rule`` that fits (like
    ``net/``; else null) and the ``verdict``, allow or block. Null urls have an empty
    host and, without a rule, are allowed; null html has no links. Other columns are
    not read.
    """
    named = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    ruled = named.select("*", rule_column(rules).alias("rule"), rule_column(rules, 0).alias("stated"))
    hosts = cut_lineage(ruled.groupBy("host").agg(
        F.count("*").alias("pages"),
        F.avg((F.coalesce("stated", F.lit("")) == "allow").cast("double")).alias("allowed"),
        F.avg((F.coalesce("stated", F.lit("")) == "block").cast("double")).alias("blocked")))
    links = (pages.where(F.col("html").contains("//"))
             .select(url_host("url").alias("source"), F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)).alias("targets"))
             .select("source", (1 / F.size("targets")).alias("part"), F.explode("targets").alias("target"))
             .withColumn("target", F.translate("target", _UPPER, _LOWER))
             .where("source != '' and source != target").groupBy("source", "target")
             .agg(F.count("*").alias("count"), F.sum("part").alias("parts")))
    links = cut_lineage(links)
    total = links.groupBy("source").agg(F.sum("count").alias("total"))
    forward = links.join(total, "source").select("source", "target", (F.col("count") / F.col("total")).alias("share"))
    # a page's links share its weight, and all pages of a host count, with links or without
    against = links.join(hosts, links.source == hosts.host).select(
        F.col("target").alias("source"), F.col("source").alias("target"), (F.col("parts") / F.col("pages")).alias("share"))

    trust = spread(hosts.select("host", F.col("allowed").alias("seed")), forward)
    distrust = spread(hosts.select("host", F.col("blocked").alias("seed")), against)
    bad = (distrust.withColumnRenamed("score", "distrust").join(trust.withColumnRenamed("score", "trust"), "host", "left")
           .where(F.col("distrust") > F.coalesce("trust", F.lit(0.0)) + MARGIN).select("host", F.lit("block").alias("standing")))
    return (ruled.join(bad, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("stated", "standing", F.lit("allow")).alias("verdict")))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
