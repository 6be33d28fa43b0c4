"""Judging web addresses by rules and by how their hosts are linked.

Addresses that a rule fits take its verdict. For the others, trust spreads from
allowed hosts along the links, and distrust from blocked hosts against them, each
host dividing what it has among its links. Both are judged as parts of the host's
ordinary PageRank, so one bad link among many weighs little. A subdomain and the host right above it count as linked
both ways, as one owner runs them.
"""

from __future__ import annotations

from math import ceil, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlestar.plans.storage import pin

DAMPING = 0.85
CHANGE = 1e-6
"""Ranks are final once none changes more than this in a round."""
MARGIN = 0.1
"""A host is blocked where its share of distrust exceeds that of trust by more than this."""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\bhref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    verdict: str
    """``allow`` or ``block``"""
    host: str
    """Fits this host and its subdomains."""
    path: str
    """Fits paths that start so."""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_fitting(rules: list[Rule], host: str, path: str) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col(host) == r.host) | F.col(host).endswith(f".{r.host}")) & F.col(path).startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """The share of each host's PageRank that came from seeds, for several kinds of rank at once.

    ``edges`` has ``kind``, ``source``, ``target``, each pair once; ``seeds`` has
    ``kind``, ``host`` and ``seed``, from 0 to 1, for every host. Seeds start with
    rank, and every host divides what it passes on evenly among its targets. Returns
    ``kind``, ``host`` and ``received``: the rank that reached the host from seeds
    over links, as a part of the rank it has when every host is a seed.
    """
    degree = edges.groupBy("kind", "source").agg(F.count(F.lit(1)).alias("_n"))
    edges = pin(edges.join(degree, ["kind", "source"]).withColumn("_part", DAMPING / F.col("_n")))
    seeds = pin(seeds.select("kind", "host", F.col("seed").alias("_seed")))
    if edges.isEmpty():
        return seeds.select("kind", "host", F.lit(0.0).alias("received"))
    # ``_all`` is the ordinary rank, where every host is a seed.
    ranks = seeds.select("*", (F.col("_seed") * (1 - DAMPING)).alias("rank"), F.lit(1 - DAMPING).alias("_all"))
    # All changes together shrink by the damping in each round, from at most the number of hosts.
    for _ in range(ceil(log(CHANGE / seeds.count()) / log(DAMPING))):
        sent = edges.join(ranks.select("kind", F.col("host").alias("source"), "rank", "_all"), ["kind", "source"])
        got = sent.groupBy("kind", F.col("target").alias("host")).agg(F.sum(F.col("rank") * F.col("_part")).alias("_got"), F.sum(F.col("_all") * F.col("_part")).alias("_got_all"))
        then = ranks.withColumnsRenamed({"rank": "_before", "_all": "_before_all"}).join(got, ["kind", "host"], "left")
        then = pin(then.withColumns({
            "rank": F.col("_seed") * (1 - DAMPING) + F.coalesce("_got", F.lit(0.0)), "_all": 1 - DAMPING + F.coalesce("_got_all", F.lit(0.0)),
        }))
        change = then.agg(F.max(F.greatest(F.abs(F.col("rank") - F.col("_before")), F.abs(F.col("_all") - F.col("_before_all"))))).first()[0] or 0.0
        ranks = then.select("kind", "host", "_seed", "rank", "_all")
        if change < CHANGE:
            break
    return ranks.select("kind", "host", ((F.col("rank") - F.col("_seed") * (1 - DAMPING)) / F.col("_all")).alias("received"))


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", html_col: str = "html", id_col: str = "page_id") -> DataFrame:
    """Return ``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``rule`` is the longest one that fits, or null. Without one, a page is blocked
    if clearly more distrust than trust reaches its host over links; a host that no
    links tie to a ruled one is allowed. A rule for one section of a host is not held against
    its other pages. Null addresses have an empty host and path.
    """
    named = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    ruled = named.withColumn("_rule", _first_fitting(rules, "host", "path"))
    links = pages.select(host_of(F.col(url_col)).alias("source"), F.explode(F.array_distinct(F.regexp_extract_all(F.col(html_col), F.lit(_LINK), F.lit(1)))).alias("target"))
    links = links.select("source", F.translate("target", _UPPER, _LOWER).alias("target"))
    hosts = pin(named.select("host").distinct())
    above = hosts.select(F.col("host").alias("source"), F.regexp_replace("host", r"^[^.]*\.", "").alias("target"))
    above = above.join(hosts.select(F.col("host").alias("target")), "target", "left_semi").select("source", "target")
    links = links.union(above).union(above.select("target", "source"))
    links = pin(links.where("source != target AND source != '' AND target != ''").distinct())
    # Trust goes to the hosts that are linked to, distrust to those that link.
    both = links.select(F.lit("trust").alias("kind"), "source", "target").union(links.select(F.lit("distrust"), F.col("target"), F.col("source")))
    # A host is a seed as far as rules allow or block its pages.
    counts = ruled.groupBy("host").agg(
        F.avg((F.coalesce(F.col("_rule.verdict"), F.lit("")) == "allow").cast("double")).alias("trust"),
        F.avg((F.coalesce(F.col("_rule.verdict"), F.lit("")) == "block").cast("double")).alias("distrust"),
    )
    linked = links.select(F.explode(F.array("source", "target")).alias("host"), F.lit(0.0).alias("trust"), F.lit(0.0).alias("distrust"))
    hosts = counts.union(linked.distinct()).groupBy("host").agg(F.max("trust").alias("trust"), F.max("distrust").alias("distrust"))
    seeds = hosts.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed"))
    signed = F.when(F.col("kind") == "distrust", F.col("received")).otherwise(-F.col("received"))
    bad = pin(spread(both, seeds).groupBy("host").agg(F.sum(signed).alias("_balance")).where(F.col("_balance") > MARGIN).select("host", F.lit("block").alias("_spread")))
    judged = ruled.join(bad, "host", "left")
    verdict = F.coalesce(F.col("_rule.verdict"), F.col("_spread"), F.lit("allow"))
    return judged.select(id_col, "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"))
