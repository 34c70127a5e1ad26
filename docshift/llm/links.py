"""URL filter: rules first, then trust and distrust spread over the host link graph.

Hosts seed a personalised PageRank along links with the share of their pages that rules
allow, and one against links with the share that rules block, since who links to a blocked
host is suspect.  A host is blocked if it has more distrust than trust, and at least half of what
a fully blocked host starts with.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.llm.components import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


DAMPING = 0.85
SUSPECT = (1 - DAMPING) / 2
TOLERANCE = SUSPECT / 1000


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # this host and all below it
    path: str  # paths that start so


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lowered; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(size, rule, verdict) of the longest rule that fits, or null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight): the share of a host's outward links that goes to another host."""
    targets = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([a-z]+:)?//([^/?#"'\s>]+)"""), 2)))
    links = pages.select("host", targets.alias("target")).withColumn("target", F.translate("target", UPPER, LOWER))
    links = links.where("host <> '' and host <> target").groupBy(F.col("host").alias("source"), "target").count()
    whole = links.groupBy("source").agg(F.sum("count").alias("whole"))
    return links.join(whole, "source").select("source", "target", (F.col("count") / F.col("whole")).alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, left: Callable[[Column], Column], damping: float = DAMPING) -> DataFrame:
    """(host, rank): personalised PageRank of all hosts that the seeds (``host``, ``rank``) reach.

    Ranks start at the seeds' own share, and each round adds what arrives over one more link.  ``left``, the sum
    or the maximum of what moves, must shrink by ``damping`` in every round; rounds end when all that
    later ones could add to a host is below ``TOLERANCE``.
    """
    own = (1 - damping) * F.col("rank")
    ranks = seeds.select("host", own.alias("rank"), own.alias("moving"))
    while (ranks.agg(left("moving")).first()[0] or 0) * damping / (1 - damping) >= TOLERANCE:
        moved = links.join(ranks.where("moving > 0"), links.source == ranks.host).groupBy("target").agg(F.sum(damping * F.col("weight") * F.col("moving")).alias("moving"))
        both = ranks.select("host", "rank", F.lit(0.0).alias("moving")).union(moved.select("target", "moving", "moving"))
        ranks = saved(both.groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("moving").alias("moving")), "host-ranks")
    return ranks.select("host", "rank")


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust), one row per row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null or relative url has an empty host and path and,
    like a host that no seed reaches, is allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    placed = pages.select("page_id", "html", host.alias("host"), path.alias("path")).withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    links = saved(host_links(placed), "host-links")
    share = lambda verdict: F.avg(F.coalesce(F.col("fit.verdict") == verdict, F.lit(False)).cast("double"))
    seeds = saved(placed.groupBy("host").agg(share("allow").alias("allow"), share("block").alias("block")), "seed-hosts")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    # along links a host deals out what it has; against them it takes a weighted mean of what its targets have
    trust = spread(links, seeds.select("host", F.col("allow").alias("rank")), F.sum).withColumnRenamed("rank", "trust")
    distrust = spread(back, seeds.select("host", F.col("block").alias("rank")), F.max).withColumnRenamed("rank", "distrust")
    ranks = saved(trust.join(distrust, "host", "full"), "host-verdicts")
    found = placed.drop("html").join(ranks, "host", "left").withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust")})
    judged = F.when((F.col("distrust") > F.col("trust")) & (F.col("distrust") >= SUSPECT), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", judged).alias("verdict"), "trust", "distrust")
