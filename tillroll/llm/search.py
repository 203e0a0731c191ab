"""Ranked lexical search: the best documents of a corpus for each of a set of queries.

Only words that some query holds can score, so a document is first restricted to
them: a bag of query terms and their frequencies.  Documents with the same bag and
the same length factor have the same score for every query.  They form a class,
found by hash and verified on the whole bag.  Each class is scored once and stands
for its members with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import text_bytes, text_portions
from tillroll.llm.staging import staged
from tillroll.llm.tokens import byte_class, lower_ascii, run_hashes, runs

# Documents returned for each query.
BEST = 10

# Queries are searched together up to about this many bytes of text; more queries
# are searched in further passes.
QUERY_BYTES = 4_000_000

# Single scores added up, and scores held, at a time.
ADDED_AT_ONCE = 1 << 21

# ASCII digits and letters, and every character beyond ASCII.
TERM = byte_class([b for b in range(256) if b >= 128 or chr(b).isalnum()])

# How much a document's length counts, in hundredths.
LENGTH_WEIGHT = 90


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in a row and the offsets of the texts in them, A-Z
    counting as a-z."""
    data, offsets = text_bytes(texts)
    starts, ends = runs(TERM[data], offsets)
    return run_hashes(lower_ascii(data), starts, ends), np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class Queries:
    """Distinct terms of some queries, sorted, and for each the queries that hold it
    (``holders`` from ``first`` on)."""

    ids: pa.Array
    vocabulary: np.ndarray
    first: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Queries:
        hashes, offsets = terms(rows["text"].combine_chunks())
        holders = np.repeat(np.arange(rows.num_rows), np.diff(offsets))
        order = np.lexsort((holders, hashes))
        hashes, holders = hashes[order], holders[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (holders[1:] != holders[:-1])
        vocabulary, first = np.unique(hashes[new], return_index=True)
        return cls(rows["item_id"].combine_chunks(), vocabulary, np.append(first, new.sum()), holders[new])


def _bags(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """How many terms each text has, and its bag: pairs of 32-bit numbers, a term's
    place in the vocabulary and its frequency, in ascending order."""
    hashes, offsets = terms(texts)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[place] == hashes)
    text = np.searchsorted(offsets, known, side="right") - 1
    pairs, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
    entries = np.column_stack([pairs % len(vocabulary), counts]).astype("<u4")
    ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(vocabulary))
    bags = pa.Array.from_buffers(pa.binary(), len(texts),
                                 [None, pa.py_buffer((8 * ends).astype(np.int32)), pa.py_buffer(entries.tobytes())])
    return np.diff(offsets), bags


def restricted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, number of terms ``n`` and ``bag`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, portion in text_portions(batch.column(1)):
                n, bags = _bags(portion, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(portion)), pa.array(n), bags], ["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(restrict, "doc_id long, n long, bag binary")


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a column of bags, and the offsets of the bags in them."""
    bags = bags.cast(pa.large_binary())
    offsets = np.frombuffer(bags.buffers()[1], dtype=np.int64)[bags.offset:bags.offset + len(bags) + 1]
    data = np.frombuffer(bags.buffers()[2] or b"", dtype="<u4", count=int(offsets[-1]) // 4)
    return data[offsets[0] // 4:].reshape(-1, 2).astype(np.int64), (offsets - offsets[0]) // 8


def _term_weights(bags: DataFrame, terms: int, documents: int) -> np.ndarray:
    """The weight of each term by how many documents hold it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                found += np.bincount(_entries(batch.column(0))[0][:, 0], minlength=terms)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "n"])

    rows = bags.select("bag").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(terms, dtype=np.int64)
    holding[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)


def _classes(bags: DataFrame, documents: int, all_terms: int) -> DataFrame:
    """A row for each distinct ``bag`` and length factor ``m``: its members with the
    smallest ids, as many as a query may return.  Each task passes on no more than
    these, so a class that holds most documents doesn't crowd one task."""
    factor = F.expr(f"{100 - LENGTH_WEIGHT} + (cast({LENGTH_WEIGHT * documents} as decimal(38,0)) * n) div {all_terms}")
    rows = bags.where("doc_id is not null and octet_length(bag) > 0").select("doc_id", factor.alias("m"), "bag")
    keys = ["hash", "m", "bag"]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id"))
    return (rows.withColumn("hash", F.xxhash64("m", "bag")).withColumn("rank", rank).where(F.col("rank") <= BEST)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).select("m", "bag", "members"))


def _best(query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best documents of each query, equal scores by ascending id."""
    order = np.lexsort((doc, -score, query))
    query, score, doc = query[order], score[order], doc[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < BEST], score[rank < BEST], doc[rank < BEST]


def _scores(m: np.ndarray, entries: np.ndarray, offsets: np.ndarray, queries: Queries,
            weights: np.ndarray) -> np.ndarray:
    """The score of each class (row) for each query (column)."""
    term, frequency = entries[:, 0], entries[:, 1]
    row = np.repeat(np.arange(len(m)), np.diff(offsets))
    value = weights[term] * ((1_000_000_000 * frequency) // (1000 * frequency + 8 * m[row]))
    holders = queries.first[term + 1] - queries.first[term]
    scores = np.zeros(len(m) * len(queries.ids), dtype=np.int64)
    ends = np.cumsum(holders)
    done = 0
    while done < len(term):  # a very long bag is added up in parts
        end = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + ADDED_AT_ONCE, side="right")))
        many = holders[done:end]
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        query = queries.holders[np.repeat(queries.first[term[done:end]], many) + within]
        np.add.at(scores, np.repeat(row[done:end] * len(queries.ids), many) + query, np.repeat(value[done:end], many))
        done = end
    return scores.reshape(len(m), len(queries.ids))


def _search(bags: DataFrame, queries: Queries, documents: int, all_terms: int) -> DataFrame:
    spark = bags.sparkSession
    shared = spark.sparkContext.broadcast((queries, _term_weights(bags, len(queries.vocabulary), documents)))
    id_type = queries.ids.type

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        none = np.empty(0, dtype=np.int64)
        best, least = (none, none, none), np.ones(len(queries.ids), dtype=np.int64)
        step = max(1, ADDED_AT_ONCE // len(queries.ids))
        for part in (batch.slice(at, step) for batch in batches for at in range(0, batch.num_rows, step)):
            scores = _scores(part.column(0).to_numpy(), *_entries(part.column(1)), queries, weights)
            if len(scores) > BEST:
                least = np.maximum(least, np.partition(scores, -BEST, axis=0)[-BEST])
            row, query = np.nonzero(scores >= least)
            members = part.column(2)
            ends = members.offsets.to_numpy() - members.offsets[0].as_py()
            many = np.diff(ends)[row]
            within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            doc = members.flatten().to_numpy()[np.repeat(ends[row], many) + within]
            found = np.repeat(query, many), np.repeat(scores[row, query], many), doc
            best = _best(*[np.concatenate(columns) for columns in zip(best, found)])
        yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(best[0])), pa.array(best[2]), pa.array(best[1])],
                                         ["item_id", "doc_id", "score"])

    kind = {"int32": "int", "int64": "long"}.get(str(id_type), "string")
    found = _classes(bags, documents, all_terms).mapInArrow(score, f"item_id {kind}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST) \
        .select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``):
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A score sums over the item's distinct terms; a rare term counts more, and a
    frequent one in a long document less.  Only scores above 0 are returned, equal
    ones by ascending ``doc_id``.

    Null texts have no terms; such documents and items find nothing.  Rows that repeat
    an ``item_id`` are one item with all their terms.  Rows that repeat a ``doc_id`` are
    documents of their own, and those without an id count in the statistics but are
    never returned.  Other columns are ignored.
    """
    items = items.groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // QUERY_BYTES
    found = []
    for number in range(passes):
        chosen = F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number
        queries = Queries.of(items.where(chosen).orderBy("item_id").toArrow())
        if not len(queries.vocabulary):
            continue
        bags = staged(restricted(docs, queries.vocabulary), "query-terms")
        documents, all_terms = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if documents:
            found.append(_search(bags, queries, documents, all_terms))
    if not found:
        kind = items.schema["item_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
