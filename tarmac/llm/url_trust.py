"""Judge URLs by rules, and all others by the links between hosts.

A rule allows or blocks a host with its subdomains from a path on. Hosts of
allowed pages are trusted seeds, hosts of blocked pages distrusted ones.
Trust flows along links: who is linked from trusted hosts is trusted too.
Distrust flows against them: who links to blocked hosts is distrusted.
Both are personalised PageRanks, worked out in Spark over the links between
hosts. Pages without a rule get their host's verdict: blocked if it has more
distrust than trust, else allowed.

A URL that is null or has no ``://`` has an empty host and path, fits no
rule, and is allowed, since nothing speaks against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sinks.files import checkpoint_dir

#: Targets of links that name a host.
_LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
STEPS_AT_ONCE = 5


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (host and path, like ``example.com/en/``) that fits, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        own_host, slash, own_path = name.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        rule = F.when(fits, F.lit(name)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[name])).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """How many links lead from each host to each other host: ``src``, ``dst`` and ``links``."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST), F.lit(1)))
    links = pages.select("host", targets.alias("dst")).withColumn("dst", F.translate("dst", _UPPER, _LOWER))
    return links.where("host <> '' and host <> dst").groupBy(F.col("host").alias("src"), "dst").agg(F.count(F.lit(1)).alias("links"))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Trust and distrust of each host: ``host``, ``trust`` and ``distrust``.

    ``seeds`` has the hosts' own ``good`` and ``bad`` weights. The ranks are
    final when all changes of a step together are below ``tolerance``.
    """
    checkpoint_dir(links.sparkSession)
    out = links.groupBy("src").agg(F.sum("links").alias("out"))
    into = links.groupBy("dst").agg(F.sum("links").alias("into"))
    edges = links.join(out, "src").join(into, "dst").select(
        "src", "dst", (F.col("links") / F.col("out")).alias("ahead"), (F.col("links") / F.col("into")).alias("back")
    ).checkpoint()
    total = seeds.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    share = lambda name: F.col(name) / F.lit(float(total[name] or 1)) * (1 - DAMPING)
    own = seeds.select("host", share("good").alias("trust"), share("bad").alias("distrust")).checkpoint()
    linked = edges.select(F.col("src").alias("host")).union(edges.select("dst")).distinct()
    ranks = own

    def step(ranks: DataFrame) -> DataFrame:
        ahead = edges.join(ranks, edges["src"] == ranks["host"]).select(
            F.col("dst").alias("host"), (F.col("trust") * F.col("ahead") * DAMPING).alias("trust"), F.lit(0.0).alias("distrust")
        )
        back = edges.join(ranks, edges["dst"] == ranks["host"]).select(
            F.col("src").alias("host"), F.lit(0.0).alias("trust"), (F.col("distrust") * F.col("back") * DAMPING).alias("distrust")
        )
        return own.union(ahead).union(back).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))

    while not linked.isEmpty():
        before = ranks
        for _ in range(STEPS_AT_ONCE):
            ranks = step(ranks)
        ranks = ranks.checkpoint()
        old = before.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
        moved = F.abs(F.col("trust") - F.coalesce("t", F.lit(0.0))) + F.abs(F.col("distrust") - F.coalesce("d", F.lit(0.0)))
        if (ranks.join(old, "host", "left").agg(F.sum(moved).alias("moved")).first()["moved"] or 0) < tolerance:
            break
    return ranks


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page, with its host's ``trust`` and ``distrust``."""
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    ruled = split.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("by_rule"))
    seeds = ruled.where("host <> ''").groupBy("host").agg(
        F.count(F.when(F.col("by_rule") == "allow", 1)).alias("good"), F.count(F.when(F.col("by_rule") == "block", 1)).alias("bad")
    )
    ranks = propagate(host_links(split), seeds)
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return ruled.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", by_host).alias("verdict"), "trust", "distrust"
    )
