"""Secrets in documents, told apart from examples by who holds them.

Candidates are found by pattern, with their places.  The values are hashed and
counted over the whole corpus by distinct texts and distinct owners: a value that
many owners share or that stands in many different texts is a copied example, one
that few hold in few texts looks live.  A second, wider set of token patterns is too loose to trust by itself; its
matches count as secrets only if their ownership makes them look live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import staged

# A value held by this many owners or more is a copied example.
EXAMPLE_OWNERS = 3

# So is one in this many different texts or more, even if a single owner has them all.
EXAMPLE_TEXTS = 10

# Kinds in the order in which spans that start together are listed: the pattern,
# the group that holds the value, and the least length of that value.
BASE_KINDS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
               r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}+", 0, 32),
}
WIDER_KINDS = {
    "issued": (r"(?:gh[oprsu]_|github_pat_|glpat-|sk_live_|rk_live_|xox[abeprs]-)[A-Za-z0-9_-]+", 0, 20),
    "bearer": (r"(?i:bearer)\x20+[A-Za-z0-9+/_.=~-]+", 0, 27),
    "url": (r"://[^\s/?#:@]+:[^\s/?#@]+@", 0, 10),
}
KINDS = BASE_KINDS | WIDER_KINDS

REDACTED = "[SECRET]"


# Long lists are worked on in parts of this length, since every step of an aggregate
# copies what it has gathered.
PART = 256


def _parts(values: Column) -> Column:
    """An array that isn't empty, in parts."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / PART).cast("int")),
                       lambda part: F.slice(values, part * PART + 1, PART))


def _before(parts: Column, after: Callable[[Column, Column], Column]) -> Column:
    """A running number before each part, from 0; ``after`` takes it past a part."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("before"))
    return F.aggregate(parts, start, lambda sums, part: F.struct(
        after(sums["at"], part).alias("at"), F.array_append(sums["before"], sums["at"]).alias("before")),
        lambda sums: sums["before"])


def _placed(text: Column, kind: str, rank: int) -> Column:
    """Matches of a kind that are long enough, with start and end.

    The text between the matches comes from splitting at the same pattern, so a
    match starts where all parts and matches before it end.
    """
    pattern, group, least = KINDS[kind]
    matches, gaps = F.col(f"matches_{kind}"), F.split(text, pattern, -1)
    paired = F.arrays_zip(F.transform(F.slice(gaps, 1, F.size(matches)), F.length).alias("gap"), matches.alias("match"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")

    def placed(sums: Column, pair: Column) -> Column:
        start = sums["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"),
                        F.regexp_extract(pair["match"], pattern, group).alias("value"))
        return F.struct(end.alias("at"), F.array_append(sums["spans"], span).alias("spans"))

    def past(at: Column, part: Column) -> Column:
        return F.aggregate(part, at, lambda n, pair: n + pair["gap"] + F.length(pair["match"]))

    parts = _parts(paired)
    spans = F.flatten(F.transform(
        F.arrays_zip(parts.alias("pairs"), _before(parts, past).alias("at")),
        lambda part: F.aggregate(part["pairs"], F.struct(part["at"].alias("at"), none.alias("spans")), placed,
                                 lambda sums: sums["spans"])))
    return F.when(F.size(matches) > 0, F.filter(spans, lambda s: F.length(s["value"]) >= least)) \
        .otherwise(none)


def find_candidates(text: Column, rows: DataFrame, carried: list[Column]) -> DataFrame:
    """``carried`` columns of ``rows`` and ``spans``: the candidates of every kind in
    ``text`` by start and then kind, each with its value."""
    text = F.coalesce(text, F.lit(""))
    found = rows.select(*carried, text.alias("text"),
                        *[F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"matches_{kind}")
                          for kind, (pattern, _, _) in KINDS.items()])
    spans = F.concat(*[_placed(F.col("text"), kind, rank) for rank, kind in enumerate(KINDS)])
    names = [c for c in found.columns if c != "text" and not c.startswith("matches_")]
    return found.select(*names, F.when(F.size(spans) > 0, F.md5("text")).alias("text_key"),
                        F.sort_array(spans).alias("spans"))


def ownership(found: DataFrame) -> DataFrame:
    """How widely each candidate value is held over ``found`` (``owner``, ``text_key``,
    ``spans``): ``value_hash``, ``n_texts`` and ``n_owners``.

    Values meet as hashes.  Distinct pairs of value and text or owner are spread over
    all tasks before they are counted, so no task gets all rows of a value copied
    everywhere.  Copies of a text count once, and rows without an owner as one owner.
    """
    held = found.select("owner", "text_key", F.explode("spans.value").alias("value")) \
        .select("owner", "text_key", F.xxhash64("value").alias("value_hash"))
    return held.groupBy("value_hash").agg(F.count_distinct("text_key").alias("n_texts"),
                                          F.count_distinct(F.struct("owner")).alias("n_owners"))


def judged_texts(found: DataFrame) -> DataFrame:
    """The spans of each distinct text that has any, with ``live`` for each span:
    ``text_key`` and ``judged``.  Copies of a text are judged once."""
    texts = found.where("text_key is not null").groupBy("text_key").agg(F.first("spans").alias("spans"))
    spans = texts.select("text_key", F.explode("spans").alias("span")) \
        .withColumn("value_hash", F.xxhash64("span.value"))
    live = (F.col("n_owners") < EXAMPLE_OWNERS) & (F.col("n_texts") < EXAMPLE_TEXTS)
    judged = spans.join(ownership(found), "value_hash").select("text_key", F.struct(
        "span.start", "span.rank", "span.end", "span.kind", live.alias("live")).alias("span"))
    secret = F.col("span.live") | F.col("span.kind").isin(*BASE_KINDS)
    return judged.where(secret).groupBy("text_key").agg(
        F.sort_array(F.collect_list("span")).alias("judged"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every document (``doc_id``, ``text``, ``source`` as its owner):
    ``doc_id`` and ``spans`` (start, rank, end, kind, live), by start and kind.

    Base kinds are always listed, wider kinds only if they look live.  Places are
    code points, ends exclusive.  Null and empty texts have no spans, repeated
    rows are scanned like any other, and other columns are ignored.
    """
    found = staged(find_candidates(F.col("text"), docs.select("doc_id", "source", "text"),
                                   [F.col("doc_id"), F.col("source").alias("owner")]), "secret-candidates")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,live:boolean>>")
    suspect = found.where("text_key is not null").join(judged_texts(found), "text_key", "left")
    return suspect.select("doc_id", F.coalesce("judged", none).alias("spans")) \
        .unionByName(found.where("text_key is null").select("doc_id", none.alias("spans")))


def redact_live_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every live secret replaced in ``text``; copied examples stay.

    All columns and rows are kept, and ``n_chars``, if there is one, follows the
    new text.  Only documents with a candidate are joined with what was judged.
    """
    found = staged(find_candidates(F.col("text"), docs.select("source", "text"),
                                   [F.col("source").alias("owner")]).where("text_key is not null"),
                   "secret-candidates")
    live = judged_texts(found).select("text_key", F.filter("judged", lambda s: s["live"]).alias("judged"))
    suspect = F.coalesce(F.col("text").rlike("|".join(f"(?:{p})" for p, _, _ in KINDS.values())), F.lit(False))
    held = docs.where(suspect).select(F.struct("*").alias("row"), F.md5("text").alias("text_key")) \
        .join(live, "text_key", "left")
    text = F.when(F.size("judged") > 0, _redacted(F.col("row.text"), F.col("judged"))) \
        .otherwise(F.col("row.text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    redacted = held.select(*[(new.get(c) if c in new else F.col("row")[c]).alias(c) for c in docs.columns])
    return docs.where(~suspect).unionByName(redacted)


def _redacted(text: Column, spans: Column) -> Column:
    """``text`` with each run of overlapping ``spans``, of which there are some, replaced once."""
    def past(at: Column, part: Column) -> Column:
        return F.greatest(at, F.array_max(F.transform(part, lambda span: span["end"])))

    def own_text(part: Column) -> Column:
        own = F.substring(text, part["at"] + 1, past(part["at"], part["spans"]) - part["at"])
        return F.struct(own.alias("text"), part["at"].alias("first"), part["spans"].alias("spans"))

    def replaced(part: Column) -> Column:
        def replace(sums: Column, span: Column) -> Column:
            before = F.substring(part["text"], sums["at"] - part["first"] + 1, span["start"] - sums["at"])
            return F.struct(
                F.greatest(sums["at"], span["end"]).alias("at"),
                F.when(span["start"] >= sums["at"], F.concat(sums["done"], before, F.lit(REDACTED)))
                .otherwise(sums["done"]).alias("done"))

        return F.aggregate(part["spans"], F.struct(part["first"].alias("at"), F.lit("").alias("done")), replace,
                           lambda sums: sums["done"])

    parts = _parts(spans)
    texts = F.transform(F.arrays_zip(parts.alias("spans"), _before(parts, past).alias("at")), own_text)
    done = F.transform(texts, replaced)
    end = F.array_max(F.transform(spans, lambda span: span["end"]))
    return F.concat(F.array_join(done, ""), F.substring(text, end + 1, F.length(text)))
