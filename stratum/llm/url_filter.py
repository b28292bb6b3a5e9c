"""Allow or block pages by rules on their urls, and by what their hosts link to.

A rule names a host and a path prefix; it fits the host and all its subdomains, and
the longest fitting rule decides.  Pages without a rule are judged by their host's
place in the link graph, by personalised PageRank over host-to-host edges.  Trust flows
from hosts with allowed pages along links, divided among all that they link to.  Distrust
is the PageRank that blocked pages' hosts have for a walk starting at the judged host: how
likely its links lead there, weighted by the blocked share of each host's pages.  As a share of the host's own walks it does not thin out when many
hosts link to the same blocked one.

A null url or one without ``://`` has an empty host and path; no rule fits it, it takes
no part in the graph, and it is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import shared_dir


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    allow: bool


#: The library's own rules.
RULES = (
    Rule("com", "/", True),
    Rule("example.com", "/en/", False),
    Rule("www.example.com", "/en/", True),
    Rule("net", "/es/", False),
    Rule("net", "/fr/", False),
)
DAMPING = 0.85
#: Scores are final once what is still to come adds less than this to a host.
TOLERANCE = 0.01
#: The scores are stored, and looked at, after this many rounds.
ROUNDS_PER_JOB = 4
#: Scores and links that one task passes on in a round; few hosts need few tasks, and few files between them.
ROWS_PER_TASK = 250_000
#: A host is blocked once more than this share of its pages is, or of the walks from it end at blocked hosts.
LIMIT = 0.5
#: Two-part endings under which anyone can register a domain.
SHARED_SUFFIX = r"^(ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}(:|$)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path, both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as (rule, allow); null if none fits."""
    chosen = None
    for r in sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.allow)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        told = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow"))
        chosen = F.when(fits, told) if chosen is None else chosen.when(fits, told)
    return F.lit(None).cast("struct<rule:string,allow:boolean>") if chosen is None else chosen


def domain_edges(hosts: DataFrame) -> DataFrame:
    """(source, target) from every host to the domain right above it, and so on up to the registered domain.

    Domains count even if they have no pages, so hosts of one domain are connected.  Top-level
    domains, and the likes of ``co.uk``, belong to nobody and connect nothing.
    """
    labels = F.split("host", r"\.")
    steps = hosts.where(~F.col("host").rlike(r"^[\d.]+(:|$)|[\[\]]") & (F.size(labels) > 2)).select(
        labels.alias("labels"), F.explode(F.sequence(F.lit(1), F.size(labels) - 2)).alias("k"))
    name = lambda k: F.array_join(F.slice("labels", k, F.size("labels")), ".")
    up = steps.select(name(F.col("k")).alias("source"), name(F.col("k") + 1).alias("target"))
    return up.where(~F.col("target").rlike(SHARED_SUFFIX)).distinct()


def host_edges(pages: DataFrame) -> DataFrame:
    """Directed (source, target, links) edges between different hosts.

    Links are absolute addresses in ``href`` and ``src`` attributes.  Hosts and the domains
    above them count as linked both ways, once; but a host that links elsewhere is judged by
    those links, not by its domain.
    """
    target = F.explode(F.regexp_extract_all(
        "html", F.lit(r"""(?i)\b(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""), F.lit(1)))
    links = pages.where(F.col("html").contains("//")).select(F.col("host").alias("source"), target.alias("target"))
    links = links.select("source", F.lower("target").alias("target")).where("source <> target and source <> '' and target <> ''")
    links = links.groupBy("source", "target").agg(F.count("*").alias("links")).checkpoint()
    up = domain_edges(pages.select("host").distinct())
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"))
    both = down.unionByName(up.join(links.select("source").distinct(), "source", "left_anti").select("source", "target"))
    return links.unionByName(both.withColumn("links", F.lit(1).cast("long"))).groupBy("source", "target").agg(F.sum("links").alias("links"))


def shares(edges: DataFrame, judged: DataFrame) -> DataFrame:
    """(kind, source, target, share): how trust and distrust pass between hosts.

    A share is the part of a host's links that lead to another host.  Trust takes it along
    the link, distrust against it.  ``judged`` holds (host, good) of hosts that the rules
    decide: bad ones pass no trust on, and where judged ones link to does not matter.
    """
    out = edges.groupBy("source").agg(F.sum("links").alias("total"))
    known = edges.join(out, "source").join(judged.withColumnRenamed("host", "source"), "source", "left").withColumn(
        "share", F.col("links") / F.col("total")).checkpoint()
    trust = known.where("good is null or good").select(F.lit("trust").alias("kind"), "source", "target", "share")
    return trust.unionByName(known.where("good is null").select(
        F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "share"))


def spread(seeds: DataFrame, passed: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of each (kind, host) over the shares ``passed`` within that kind.

    ``seeds`` holds (kind, host, score).  Scores keep the seeds' unit: a seed has at least
    its own score, whatever it links to.  What a number of rounds adds bounds what all later
    ones can add, as every round passes on at most ``damping`` of what the last one moved.
    """
    passed, seeds = passed.checkpoint(), seeds.checkpoint()
    tasks = 1 + (passed.count() + seeds.count()) // ROWS_PER_TASK
    passed, seeds = passed.coalesce(tasks), seeds.coalesce(tasks)
    scores, left = seeds, damping ** ROUNDS_PER_JOB
    while True:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(ROUNDS_PER_JOB):
            flow = scores.withColumnRenamed("host", "source").join(passed, ["kind", "source"]).select(
                "kind", F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
            scores = seeds.unionByName(flow).groupBy("kind", "host").agg(F.sum("score").alias("score")).coalesce(tasks)
        scores = scores.checkpoint()
        added = scores.join(before, ["kind", "host"], "left").agg(F.max(F.col("score") - F.coalesce("before", F.lit(0.0)))).first()[0]
        if (added or 0.0) * left / (1 - left) < tolerance:
            return scores


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, the deciding rule (or null) and the verdict."""
    shared_dir(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    read = pages.select("page_id", "url", "html").select("page_id", "html", host.alias("host"), path.alias("path"))
    read = read.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    share = lambda allowed: F.avg(F.when(F.col("fit.allow") == allowed, 1.0).otherwise(0.0))
    hosts = read.where("host <> ''").groupBy("host").agg(share(True).alias("trust"), share(False).alias("distrust")).checkpoint()
    judged = hosts.where(F.greatest("trust", "distrust") > LIMIT).select("host", (F.col("trust") > F.col("distrust")).alias("good"))
    seeds = hosts.where("trust > 0").select(F.lit("trust").alias("kind"), "host", F.col("trust").alias("score")).unionByName(
        hosts.where("distrust > 0").select(F.lit("distrust").alias("kind"), "host", F.col("distrust").alias("score")))
    scores = spread(seeds, shares(host_edges(read), judged)).groupBy("host").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")))
    blocked = scores.where((F.col("distrust") > LIMIT) & (F.col("distrust") > F.col("trust"))).select(
        "host", F.lit(True).alias("blocked"))
    allow = F.coalesce("fit.allow", ~F.coalesce("blocked", F.lit(False)))
    return read.drop("html").join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.when(allow, "allow").otherwise("block").alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by the library's rules and the link graph."""
    return judge(spark.read.parquet(f"{source_dir}/pages.parquet"))
