"""Page filters by host rules and by trust that spreads over the hosts' link graph.

Rules decide the pages that they fit.  For all others, trust flows from hosts
with allowed pages to the hosts that they name, and distrust flows backwards,
from hosts with blocked pages to the hosts that name them (both as personalised
PageRank).  A host with more distrust than trust is blocked.  Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A page names another host by an absolute link or in a copyright notice.
NAMED_HOST = r"(?:://|&copy;\s*|©\s*)([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
DAMPING = 0.85
TURNS = 12


@dataclass(frozen=True)
class Rule:
    """`verdict` for the pages of a host and its subdomains whose path starts with `path`."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the path, query or fragment, in ASCII lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the first `/` after the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule], field: str = "text") -> Column:
    """A field of the longest rule that fits, or NULL.  `rules` is a stated list, checked in one pass."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts that both have pages."""
    hosts = pages.select(F.col("host").alias("target")).where("target <> ''").distinct()
    named = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(NAMED_HOST), F.lit(1)),
                                         lambda h: F.translate(h, UPPER, LOWER)))
    links = (pages.where("host <> '' AND html IS NOT NULL").select(F.col("host").alias("source"),
                                                                   F.explode(named).alias("target"))
             .where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))
    return links.join(hosts, "target", "left_semi").select("source", "target", "links")


def host_trust(pages: DataFrame, damping: float = DAMPING, turns: int = TURNS) -> DataFrame:
    """Trust and distrust of every host; each kind sums to at most 1 over all hosts.

    `pages` needs host, html and the verdict of its rule (or NULL).  The seeds
    are hosts with allowed or blocked pages, by their number.  Hosts that no
    seed reaches have neither.
    """
    edges = staged(host_edges(pages), "host-edges")
    out = edges.groupBy("source").agg(F.sum("links").alias("all"))
    back = edges.groupBy("target").agg(F.sum("links").alias("all"))
    flow = staged(
        edges.join(out, "source").select(F.lit("allow").alias("kind"), F.col("source").alias("host"),
                                         F.col("target").alias("to"), (F.col("links") / F.col("all")).alias("share"))
        .unionByName(edges.join(back, "target").select(
            F.lit("block").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"),
            (F.col("links") / F.col("all")).alias("share"))), "host-flow")
    seeds = (pages.where("host <> '' AND verdict IS NOT NULL").groupBy("host", F.col("verdict").alias("kind"))
             .agg(F.count(F.lit(1)).alias("pages")))
    sums = seeds.groupBy("kind").agg(F.sum("pages").alias("all"))
    start = staged(seeds.join(F.broadcast(sums), "kind")  # two rows
                   .select("kind", "host", (F.col("pages") / F.col("all")).alias("rank")), "host-seeds")
    rank = start
    for turn in range(1, turns + 1):
        moved = rank.join(flow, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.lit(damping) * F.col("rank") * F.col("share")).alias("rank"))
        rank = (moved.unionByName(start.withColumn("rank", F.lit(1 - damping) * F.col("rank")))
                .groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        if turn % 3 == 0 or turn == turns:
            rank = staged(rank, "host-rank")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    return rank.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every page.

    `pages` needs page_id, url and html.  A page without a fitting rule follows
    its host: blocked where distrust exceeds trust, else allowed.  So is a page
    whose url is NULL or has no host.  Repeated rows are all judged.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = parts.withColumns({"rule": fitting_rule(F.col("host"), F.col("path"), rules),
                               "verdict": fitting_rule(F.col("host"), F.col("path"), rules, "verdict")})
    known = host_trust(ruled)
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    return ruled.drop("html").join(known, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(distrust > trust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
