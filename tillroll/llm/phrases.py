"""Phrases of two or three words that occur together more than chance would have it.

Phrases are grown from their beginnings, best first.  A phrase is never more
frequent than its beginning, nor a beginning than its first word, so the counts of
what is already known bound the score of everything that may still grow from it.
Words and pairs of words are counted throughout.  Pairs then grow in waves: only
those are extended whose bound reaches a floor, the score of about the best few
thousand pairs of their language.  When enough phrases at or above the floor
survive, nothing below it can matter, and the language is settled; the others go on
with a lower floor, down to none.

Which pairs to extend is told to all tasks by a table of fixed size with a few bits
for each slot.  Phrases that share a slot are counted needlessly, never wrongly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import text_bytes, text_portions
from tillroll.llm.shingles import mixed
from tillroll.llm.staging import staged
from tillroll.llm.tokens import byte_class, lower_ascii, run_hashes, runs

# Phrases returned for each language, and how often a phrase must occur.
TOP = 2000
LEAST_COUNT = 10

# A phrase is dropped if a longer one has at least this share of its occurrences.
LONGER_SHARE = 50

# Pairs above the first floor, and how many times more there are above each next one.
FIRST_WAVE = 3 * TOP
WIDER = 8

BREAKS = byte_class(b".,;:!?\n\v\f\r")
WORD = ~(BREAKS | byte_class(b" \t"))

# Texts are counted in portions of about this many bytes.
PORTION_BYTES = 5 << 20

SLOT_BITS = 22

# What a pair's slot says: the pair may begin a phrase that reaches the floor, may end
# one, or reaches it itself.
BEGINS, ENDS, REACHES = 1, 2, 4

# Tries to find hashes that tell all words apart.
HASH_TRIES = 8


def _words(texts: pa.Array, languages: list[str], trial: int
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the texts; start, end, hash, text and piece of every word.  Equal
    words of different languages have different hashes."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends = runs(WORD[data], offsets)
    text = np.searchsorted(offsets, starts, side="right") - 1
    seeds = np.array([xxhash.xxh3_64_intdigest(language, seed=trial) for language in languages], dtype=np.uint64)
    piece = np.cumsum(BREAKS[data], dtype=np.int64)[starts] + text
    return data, starts, ends, run_hashes(data, starts, ends, seeds[text] if len(seeds) else 0), text, piece


def _distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of distinct combinations of ``keys`` and how often each occurs."""
    if not len(keys[0]):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    order = np.argsort(reduce(lambda so_far, key: mixed(so_far + key), keys))
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    first = np.flatnonzero(new)
    return order[first], np.diff(np.append(first, len(order)))


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _mapped(docs: DataFrame, count: Callable[[pa.Array, list[str]], list[pa.Array]], schema: str) -> DataFrame:
    """The columns that ``count`` makes of each portion of texts and their languages."""
    names = [column.split()[0] for column in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, portion in text_portions(batch.column(0), PORTION_BYTES):
                languages = batch.column(1).slice(first, len(portion)).to_pylist()
                yield pa.RecordBatch.from_arrays(count(portion, languages), names)

    return docs.select("text", "lang").mapInArrow(rows, schema)


def _word_counts(docs: DataFrame, trial: int) -> DataFrame:
    """``hash``, ``lang``, ``word`` and ``n`` of every word, and a row with an empty word
    and the number of all words for every language."""

    def count(texts: pa.Array, languages: list[str]) -> list[pa.Array]:
        data, starts, ends, hashes, text, _ = _words(texts, languages, trial)
        first, n = _distinct(hashes)
        buffer = memoryview(data.tobytes())
        words = [str(buffer[a:b], "utf-8") for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        totals = np.bincount(text, minlength=len(languages))
        return [pa.concat_arrays([_signed(hashes[first]), pa.array(np.zeros(len(languages), dtype=np.int64))]),
                pa.array([languages[i] for i in text[first].tolist()] + languages, pa.string()),
                pa.array(words + [""] * len(languages), pa.string()),
                pa.array(np.concatenate([n, totals]))]

    found = _mapped(docs, count, "hash long, lang string, word string, n long")
    return found.groupBy("hash", "lang", "word").agg(F.sum("n").alias("n"))


def _frequent_words(docs: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Words that occur often enough, the number of all words by language, and which
    hashes tell them apart from every other word."""
    for trial in range(HASH_TRIES):
        words = staged(_word_counts(docs, trial), "words")
        shared = words.where("word <> ''").groupBy("hash").agg(F.count(F.lit(1)).alias("words"), F.max("n").alias("n"))
        if shared.where((F.col("words") > 1) & (F.col("n") >= LEAST_COUNT)).isEmpty():
            totals = words.where("word = ''").select("lang", F.col("n").alias("n_words"))
            return words.where((F.col("word") != "") & (F.col("n") >= LEAST_COUNT)), totals, trial
    raise RuntimeError("the corpus has too many words to tell them apart by 64-bit hashes")


def _slot_table(rows: DataFrame, slot: Column, flags: Column) -> np.ndarray:
    """For every slot all flags of its rows."""
    found = rows.select(F.shiftrightunsigned(slot, 64 - SLOT_BITS).cast("int").alias("slot"), flags.alias("flags")) \
        .groupBy("slot").agg(F.bit_or("flags").alias("flags")).toArrow()
    table = np.zeros(1 << SLOT_BITS, dtype=np.uint8)
    table[found["slot"].to_numpy()] = found["flags"].to_numpy()
    return table


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - SLOT_BITS)


def _pair_counts(docs: DataFrame, words: DataFrame, trial: int) -> DataFrame:
    """``first``, ``second`` and ``n`` of every pair of neighbouring words that occurs
    often enough; both words must, too."""
    shared = docs.sparkSession.sparkContext.broadcast(_slot_table(words, F.col("hash"), F.lit(1)))

    def count(texts: pa.Array, languages: list[str]) -> list[pa.Array]:
        *_, hashes, _, piece = _words(texts, languages, trial)
        frequent = shared.value[_slots(hashes)] > 0
        at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[:-1] == piece[1:]))
        first, second = hashes[at], hashes[at + 1]
        places, n = _distinct(first, second)
        return [_signed(first[places]), _signed(second[places]), pa.array(n)]

    return _mapped(docs, count, "first long, second long, n long").groupBy("first", "second") \
        .agg(F.sum("n").alias("a")).where(F.col("a") >= LEAST_COUNT)


def _triple_counts(docs: DataFrame, pairs: DataFrame, flags: Column, trial: int) -> DataFrame:
    """``first``, ``second``, ``third`` and ``a`` of the triples that may reach the floor
    or hold a pair that does, if they occur often enough."""
    pair_slot = F.col("first").bitwiseXOR(F.shiftleft("second", 7))
    shared = docs.sparkSession.sparkContext.broadcast(_slot_table(pairs, pair_slot, flags))

    def count(texts: pa.Array, languages: list[str]) -> list[pa.Array]:
        *_, hashes, _, piece = _words(texts, languages, trial)
        pair = shared.value[_slots(hashes[:-1] ^ (hashes[1:] << np.uint64(7)))]
        left, right = pair[:-1], pair[1:]
        grows = ((left & BEGINS) > 0) & ((right & ENDS) > 0)
        matters = (left > 0) & (right > 0) & (((left | right) & REACHES) > 0)
        at = np.flatnonzero((grows | matters) & (piece[:-2] == piece[2:]))
        keys = hashes[at], hashes[at + 1], hashes[at + 2]
        places, n = _distinct(*keys)
        return [*[_signed(key[places]) for key in keys], pa.array(n)]

    return _mapped(docs, count, "first long, second long, third long, n long").groupBy("first", "second", "third") \
        .agg(F.sum("n").alias("a")).where(F.col("a") >= LEAST_COUNT)


def score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)) in exact numbers."""
    wide = [f"cast({name} as decimal(20,0))" for name in (a, left, right)]
    return F.expr(f"({wide[0]} * {wide[0]} * 1000000) div ({wide[1]} * {wide[2]})")


def _level(of: Column) -> Column:
    """Scores in coarse steps; a higher score never has a lower level."""
    return F.floor(4 * F.log2(of + 1)).cast("int")


def _scored_pairs(counts: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs with the words and counts of both parts."""
    first = words.select(F.col("hash").alias("first"), "lang", F.col("word").alias("w1"), F.col("n").alias("l"))
    second = words.select(F.col("hash").alias("second"), F.col("word").alias("w2"), F.col("n").alias("r"))
    return counts.join(first, "first").join(second, "second").withColumn("score", score("a", "l", "r"))


def _floors(pairs: DataFrame, above: int) -> DataFrame:
    """For each language the level that about ``above`` pairs reach; 0 if it has fewer."""
    downward = Window.partitionBy("lang").orderBy(F.desc("level"))
    levels = pairs.groupBy("lang", _level(F.col("score")).alias("level")).agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("reached", F.sum("n").over(downward))
    return levels.groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("reached") >= above, F.col("level"))), F.lit(0)).alias("floor"))


def _scored_triples(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Triples with the lower-scoring of their two cuts."""
    begin = pairs.select("first", "second", "lang", "w1", "w2", F.col("l").alias("n1"), F.col("a").alias("n12"))
    end = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"),
                       F.col("w2").alias("w3"), F.col("r").alias("n3"), F.col("a").alias("n23"))
    cuts = counts.join(begin, ["first", "second"]).join(end, ["second", "third"]).withColumns(
        {"cut_1": score("a", "n1", "n23"), "cut_2": score("a", "n12", "n3")})
    early = F.col("cut_1") <= F.col("cut_2")
    return cuts.select("first", "second", "third", "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a",
                       F.when(early, F.col("n1")).otherwise(F.col("n12")).alias("l"),
                       F.when(early, F.col("n23")).otherwise(F.col("n3")).alias("r"),
                       F.least("cut_1", "cut_2").alias("score"))


def _survivors(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """All phrases but the pairs that a triple contains too often."""
    longer = triples.select("first", "second", F.col("a").alias("longest")).unionByName(
        triples.select(F.col("second").alias("first"), F.col("third").alias("second"), F.col("a").alias("longest"))) \
        .groupBy("first", "second").agg(F.max("longest").alias("longest"))
    kept = pairs.join(longer, ["first", "second"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < LONGER_SHARE * F.col("a")))
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    return kept.withColumn("phrase", F.concat_ws(" ", "w1", "w2")).select(*columns).unionByName(triples.select(*columns))


def _ranked(phrases: DataFrame) -> DataFrame:
    """The best phrases of each language.  They are ranked within shares first, so
    that no task sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    shares = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))
    best = phrases.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(shares))).withColumn("place", place) \
        .where(F.col("place") <= TOP).drop("share", "place")
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))) \
        .where(F.col("rank") <= TOP)


def collocations(docs: DataFrame) -> DataFrame:
    """The best phrases of each language in ``docs`` (``text``, ``lang``): ``lang``, ``rank``,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts, all words ``n``
    and ``score``.

    Words are separated by spaces and tabs, A-Z count as a-z, and no phrase goes past
    punctuation or a line's end.  A phrase is cut where that scores lowest.  A null
    text has no words and a null language is ``und``.  Repeated rows count each time.
    Languages without a phrase that occurs often enough have no rows; nor has an empty
    table.  Other columns are ignored.
    """
    docs = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    words, totals, trial = _frequent_words(docs)
    pairs = staged(_scored_pairs(_pair_counts(docs, words, trial), words), "pairs")
    found, above = [], FIRST_WAVE
    while True:
        floored = pairs.join(F.broadcast(_floors(pairs, above)), "lang")  # a row per language
        reaches = _level(F.col("score")) >= F.col("floor")
        begins = _level(F.expr("a * 1000000 div l")) >= F.col("floor")
        ends = _level(F.expr("a * 1000000 div r")) >= F.col("floor")
        # A pair that is frequent enough has some flag, for the triples that hold it
        # beside one that reaches the floor.
        flags = (F.when(begins, BEGINS).otherwise(0) + F.when(ends, ENDS).otherwise(0)
                 + F.when(reaches, REACHES).otherwise(0) + 8).cast("int")
        triples = staged(_scored_triples(_triple_counts(docs, floored, flags, trial), pairs), "triples")
        floors = floored.select("lang", "floor").distinct()
        known = staged(_survivors(floored.where(reaches), triples).join(F.broadcast(floors), "lang").where(reaches), "phrases")
        counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("survivors"))
        open_languages = floors.join(counts, "lang", "left").where(
            (F.col("floor") > 0) & (F.coalesce("survivors", F.lit(0)) < TOP)).select("lang")
        open_languages = staged(open_languages, "open-languages")
        found.append(known.join(F.broadcast(open_languages), "lang", "left_anti"))
        if open_languages.isEmpty():
            break
        pairs = pairs.join(F.broadcast(open_languages), "lang", "left_semi")
        docs = docs.join(F.broadcast(open_languages), "lang", "left_semi").select("text", "lang")
        above *= WIDER
    return _ranked(reduce(DataFrame.unionByName, found)).join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
