"""Judge pages by their url, and hosts without a rule by their neighbourhood.

Rules name a host and the start of a path.  Where none fits, the host's place in
the link graph decides.  Trust starts at hosts whose pages the rules allow and
follows links, as personalised PageRank over host edges, and is measured against the
PageRank that the host would have if all hosts were trusted.  Distrust starts at hosts
whose pages they block and runs links backwards, to those who point there: it is the
chance that a walk along links from a host ends at a blocked one.  It depends on where
the host links to and not on how many others link there too, so a large link farm is
distrusted like a single host.  Both lie between 0 and 1.  A host is blocked when much
distrust and less trust reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import staged

ALLOW, BLOCK = "allow", "block"

RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

# Share of a score that is passed on along a link.
DAMPING = 0.7
ROUNDS = 12

# Rounds after which the scores are written out and read back.
ROUNDS_PER_STAGE = 4

# Distrust from which on a host is blocked.  A full seed has 1, and a host that links
# only to such seeds has DAMPING.
LEAST_DISTRUST = 0.4

# A domain with more hosts below it is shared by owners who don't answer for each other.
MOST_SUBDOMAINS = 50

# Words that make a host a seed of distrust when a part of its name is one.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "gambling", "pills", "poker", "porn", "spam",
                 "warez", "xxx")

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"(?i)\bhref\s*=\s*[\"']?[a-z][a-z0-9+.-]*://([^/?#\"'\s>]+)"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path begins ``path``."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def ruled_pages(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and the rule's ``ruling``."""
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    rulings = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()],
                         F.lit(None).cast("string"))
    return ruled.withColumn("ruling", rulings)


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct edges between hosts, ``source`` to ``target``.

    A host has an edge to every other host that its pages link to.  A host and
    the domain right above it answer for each other and are joined both ways, unless
    that domain has no pages itself, as with public suffixes, or very many hosts.
    """
    host = host_of(F.col("url"))
    links = pages.select(host.alias("source"), F.explode(F.array_distinct(F.regexp_extract_all(
        "html", F.lit(LINKED_HOST), F.lit(1)))).alias("target")) \
        .select("source", F.translate("target", UPPER, LOWER).alias("target")).distinct()
    hosts = pages.select(host.alias("source")).distinct()
    above = hosts.where(F.size(F.split("source", r"\.")) > 2) \
        .select("source", F.regexp_extract("source", r"^[^.]*\.(.*)$", 1).alias("target"))
    owned = above.groupBy("target").count().where(F.col("count") <= MOST_SUBDOMAINS) \
        .join(hosts.withColumnRenamed("source", "target"), "target", "left_semi")
    above = above.join(owned.select("target"), "target", "left_semi").select("source", "target")
    below = above.select(F.col("target").alias("source"), F.col("source").alias("target"))
    edges = links.unionByName(above).unionByName(below)
    return edges.where("source <> target and source <> '' and target <> ''").distinct()


def host_standing(ruled: DataFrame, edges: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after propagation over ``edges``, from 0 to 1.

    A seed weighs the share of its host's pages that the rules allow or block; a
    blocked word in the host's name makes it a full seed of distrust.
    """
    named = F.col("host").rlike(r"(^|[.-])(" + "|".join(BLOCKED_WORDS) + r")([.-]|$)")
    per_host = ruled.where("host <> ''").groupBy("host").agg(
        *[F.avg((F.coalesce(F.col("ruling"), F.lit("")) == ruling).cast("double")).alias(kind)
          for kind, ruling in (("trust", ALLOW), ("distrust", BLOCK))])
    ends = edges.select(F.explode(F.array("source", "target")).alias("host")).distinct()
    hosts = per_host.join(ends, "host", "full").na.fill(0.0)
    hosts = hosts.withColumn("distrust", F.when(named, F.lit(1.0)).otherwise(F.col("distrust")))
    seeds = staged(hosts.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("rank"), F.lit(1.0), F.lit("distrust"), "distrust")).alias("kind", "seed")), "host-seeds")
    # Either way, a link counts as its share of all links of the host that has it.
    shares = edges.join(edges.groupBy("source").agg(F.count(F.lit(1)).alias("fan")), "source")
    forward = F.explode(F.array(F.lit("trust"), F.lit("rank"))).alias("kind")
    flows = staged(shares.select(forward, F.col("source").alias("host"), "target", "fan").unionByName(
        shares.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"),
                      F.col("source").alias("target"), "fan")), "host-flows")
    # A walk that ends at a blocked host goes no further.
    going_on = F.when(F.col("kind") == "distrust", 1 - F.col("seed")).otherwise(F.lit(1.0))
    scores = seeds.select("kind", "host", F.col("seed").alias("score"))
    for done in range(1, ROUNDS + 1):
        received = flows.join(scores, ["kind", "host"]).groupBy("kind", F.col("target").alias("host")) \
            .agg(F.sum(F.col("score") / F.col("fan")).alias("received"))
        scores = seeds.join(received, ["kind", "host"], "left").select(
            "kind", "host", (F.col("seed") + DAMPING * going_on
                             * F.coalesce("received", F.lit(0.0))).alias("score"))
        if done % ROUNDS_PER_STAGE == 0:
            scores = staged(scores, "host-scores")
    return scores.groupBy("host").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("score"))).alias(kind) for kind in ("trust", "rank", "distrust")]) \
        .select("host", (F.col("trust") / F.col("rank")).alias("trust"), "distrust")


def judge_pages(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and
    ``distrust`` of every page (``page_id``, ``url``, ``html``).

    The longest fitting rule decides; without one the standing of the host does.
    A null url, or one without ``://``, has an empty host and path and is allowed.
    Null pages add no links, repeated rows are judged alike, and other columns
    are ignored.
    """
    ruled = ruled_pages(pages, rules or RULES)
    standing = host_standing(ruled, staged(host_edges(pages), "host-edges"))
    blocked = (F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust"))
    verdict = F.coalesce("ruling", F.when(blocked, F.lit(BLOCK)).otherwise(F.lit(ALLOW)))
    return ruled.join(standing, "host", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
