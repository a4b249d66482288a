"""Judge URLs by rules, and the rest by trust that spreads over links between hosts.

Trust starts at hosts with URLs that a rule allows and follows links: who is
linked from trusted hosts is trusted. Distrust starts at hosts with blocked URLs
and follows links backwards: who links to blocked hosts is distrusted. Both are
personalised PageRanks over the same host edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshrink.llm.staging import written

DAMPING = 0.85
#: Part of all trust and distrust that may still be on its way when the ranks count as final.
UNSETTLED = 0.01
#: Links followed before the ranks are written and measured.
STEPS_AT_ONCE = 4
#: A host is blocked if its share of distrust is over this many times its share of trust.
DISTRUST_RATIO = 4.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(rules: Sequence[Rule], field: str) -> Column:
    """The longest fitting rule's name or verdict, null if none fits."""
    ordered = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    host, path = F.col("host"), F.col("path")
    return F.coalesce(*(F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                               F.lit(r.host + r.path if field == "rule" else r.verdict)) for r in ordered), F.lit(None).cast("string"))


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts with their numbers: those in the pages' HTML, and from each subdomain to its parent and back.

    Links within a host say nothing about others and are left out.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\b(?:href|src)\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1)))
    linked = pages.select("host", target.alias("link")).select(
        F.col("host").alias("a"), url_host(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))).alias("b"))
    links = linked.where("a <> '' and b <> '' and a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("n"))
    hosts = pages.select("host").where("host <> ''").distinct()
    parents = hosts.select(F.col("host").alias("a"), F.regexp_extract("host", r"^[^.]*\.(.*\..*)$", 1).alias("b")).join(
        hosts.select(F.col("host").alias("b")), "b", "left_semi").select("a", "b", F.lit(1.0).alias("n"))
    return links.unionByName(parents).unionByName(parents.select(F.col("b").alias("a"), F.col("a").alias("b"), "n")).groupBy("a", "b").agg(F.sum("n").alias("n"))


def _shares(edges: DataFrame, source: str, target: str) -> DataFrame:
    total = edges.groupBy(source).agg(F.sum("n").alias("total"))
    return edges.join(total, source).select(F.col(source).alias("host"), F.col(target).alias("to"), (F.col("n") / F.col("total")).alias("share"))


def host_trust(hosts: DataFrame, edges: DataFrame) -> DataFrame:
    """Personalised PageRank of trust along ``edges`` and of distrust against them, from the seeds of ``hosts``.

    ``hosts`` has host, allowed and blocked (numbers of URLs that rules allow
    and block). Returns host, trust and distrust, each a share of all there is.
    Both spread until they reach no further host and hardly grow: a host at the
    end of a long chain of links gets its share too. Repeated edges add up.
    """
    sums = hosts.agg(F.greatest(F.sum("allowed"), F.lit(1)).alias("a"), F.greatest(F.sum("blocked"), F.lit(1)).alias("b")).first()
    seeds = written(hosts.select("host", (F.col("allowed") / (sums["a"] or 1)).alias("seed"), (F.col("blocked") / (sums["b"] or 1)).alias("bad_seed")), "host-seeds")
    moves = written(_shares(edges, "a", "b").withColumn("backwards", F.lit(False))
                    .unionByName(_shares(edges, "b", "a").withColumn("backwards", F.lit(True))), "host-moves")
    start = [(F.col(seed) * (1 - DAMPING)).alias(name) for seed, name in (("seed", "trust"), ("bad_seed", "distrust"))]
    ranks, last = seeds.select("host", *start), None
    while True:
        for _ in range(STEPS_AT_ONCE):
            carried = moves.join(ranks, "host").groupBy(F.col("to").alias("host")).agg(
                F.sum(F.when(~F.col("backwards"), F.col("share") * F.col("trust"))).alias("in_trust"),
                F.sum(F.when(F.col("backwards"), F.col("share") * F.col("distrust"))).alias("in_distrust"))
            ranks = seeds.join(carried, "host", "full_outer").select(
                "host", *((F.coalesce(s, F.lit(0.0)) * (1 - DAMPING) + F.coalesce("in_" + r, F.lit(0.0)) * DAMPING).alias(r)
                          for s, r in ((F.col("seed"), "trust"), (F.col("bad_seed"), "distrust"))))
        ranks = written(ranks, "host-ranks")
        # Ranks only grow, so the growth of their sum is all that has moved since the last look.
        now = ranks.agg(F.sum(F.col("trust") + F.col("distrust")).alias("sum"), F.count_if(F.col("trust") > 0).alias("trusted"),
                        F.count_if(F.col("distrust") > 0).alias("distrusted")).first()
        if last and (now["trusted"], now["distrusted"]) == (last["trusted"], last["distrusted"]) and now["sum"] - last["sum"] <= UNSETTLED:
            return ranks
        if now["sum"] is None:
            return ranks
        last = now


def judge_urls(pages: DataFrame, rules: Sequence[Rule], *, id_col: str = "page_id") -> DataFrame:
    """The verdict on every URL: ``id_col``, host, path, rule and verdict (allow or block).

    The longest rule that fits decides. Without one, the host's trust and
    distrust do; a URL without host, or of a host that neither reaches, is
    allowed. Null HTML has no links.
    """
    read = pages.select(F.col(id_col), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("html").cast("string"))
    judged = read.drop("html").withColumns({"rule": _rule(rules, "rule"), "ruled": _rule(rules, "verdict")})
    hosts = judged.where("host <> ''").groupBy("host").agg(F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    ranks = host_trust(hosts, written(host_edges(read), "host-edges"))
    distrusted = ranks.where(F.col("distrust") > DISTRUST_RATIO * F.col("trust")).select("host", F.lit("block").alias("spread"))
    return judged.join(distrusted, "host", "left").select(id_col, "host", "path", "rule", F.coalesce("ruled", "spread", F.lit("allow")).alias("verdict"))
