"""Near-duplicate embeddings by graphs over shards.

Vectors are dealt into shards, and every shard gets a hierarchical navigable
small-world graph.  Every vector then queries every shard, in blocks.  A query
widens its beam while all it finds is linked; a block widens the beams of all its
queries until an audit against a full comparison finds no more queries with missing
links than allowed.  Cosines are verified in double precision.  A block returns how
many links each vector has and only enough of them to connect what they connect.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import hnsw
from tillroll.llm.components import connected_components
from tillroll.llm.staging import staged

LEAST_COSINE = 0.95

# Shards are at least so many, and hold about so many vectors at most.
LEAST_SHARDS = 8
SHARD_VECTORS = 100_000

# An index travels in pieces of so many bytes: Spark holds several copies of a row at
# a time when it sorts, and can put away only whole rows.
PIECE_BYTES = 1 << 20

# Queries that meet a shard in one task.
BLOCK_QUERIES = 16_384

# Queries that search a graph together.
STEP_QUERIES = 512

# Queries that are compared with a whole shard together.
FULL_QUERIES = 64

# Beams widen from the first to the widest.  What needs more is compared with the
# whole shard, which then costs less.
FIRST_BEAM, WIDEST_BEAM = 32, 256

# Share of audited queries with links for which a block has to find all of them, and
# how many of its queries are audited.
LEAST_RECALL = 0.99
AUDITED = 1024

# Single-precision cosines this far under the least one are verified as well.
SLACK = 1e-4


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: no null, no infinite or undefined component,
    and not all zero."""
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _values(column: pa.ChunkedArray) -> np.ndarray:
    """Rows from a column of equally long lists."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to unit length, in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows


def _index(shard: pa.Table) -> pa.Table:
    """The shard's vectors and graph, cut into pieces."""
    values = _values(shard.column("embedding"))
    graph, order = hnsw.build(_unit(values))
    ids, copies = (shard.column(c).to_numpy()[order] for c in ("rep", "copies"))
    out = io.BytesIO()
    np.savez(out, values=values[order], ids=ids, copies=copies, **{f"level{i}": links for i, links in enumerate(graph.levels)})
    data = out.getbuffer()
    pieces = [data[at:at + PIECE_BYTES].tobytes() for at in range(0, len(data), PIECE_BYTES)]
    return pa.table({"shard": pa.array([shard.column("shard")[0].as_py()] * len(pieces), shard.column("shard").type),
                     "piece": pa.array(range(len(pieces)), pa.int64()), "data": pa.array(pieces, pa.binary())})


def _stored(index: pa.Table) -> tuple[hnsw.Graph, np.ndarray, np.ndarray, np.ndarray]:
    """Graph, exact vectors, ids and numbers of copies from the pieces of an index."""
    pieces = index.select(["piece", "data"]).sort_by("piece").column("data")
    stored = np.load(io.BytesIO(b"".join(piece.as_py() for piece in pieces)))
    exact = _unit(stored["values"])
    levels = [stored[f"level{i}"] for i in range(sum(name.startswith("level") for name in stored.files))]
    return hnsw.Graph(exact.astype(np.float32), levels), exact, stored["ids"], stored["copies"]


def _links(graph: hnsw.Graph, exact: np.ndarray, queries: np.ndarray, beam: int
           ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, row) with at least the least cosine, a few queries at a time and all
    pairs of a query together.  Queries whose whole beam is linked search again with
    twice the beam."""
    waiting = np.arange(len(queries))
    while len(waiting) and beam <= WIDEST_BEAM:
        full = []
        for at in range(0, len(waiting), STEP_QUERIES):
            some = waiting[at:at + STEP_QUERIES]
            ids, near = graph.search(queries[some].astype(np.float32), beam)
            linked = near >= LEAST_COSINE - SLACK
            more = linked.all(axis=1) & (ids.shape[1] < len(exact))
            full.append(some[more])
            query, place = np.nonzero(linked & ~more[:, None])
            rows = ids[query, place]
            sure = np.einsum("kd,kd->k", queries[some[query]], exact[rows]) >= LEAST_COSINE
            yield some[query][sure], rows[sure]
        waiting, beam = np.concatenate(full), 2 * beam
    for at in range(0, len(waiting), FULL_QUERIES):
        some = waiting[at:at + FULL_QUERIES]
        query, rows = np.nonzero(queries[some] @ exact.T >= LEAST_COSINE)
        yield some[query], rows


def audited_links(graph: hnsw.Graph, exact: np.ndarray, queries: np.ndarray, stored: np.ndarray
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``_links`` with the narrowest beam whose recall passes the audit.

    Every query counts alike, however many links it has.  ``stored`` tells which
    queries are in the graph themselves; a match with itself is no link.
    """
    audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    expected = np.concatenate([np.count_nonzero(queries[audited[at:at + FULL_QUERIES]] @ exact.T >= LEAST_COSINE, axis=1)
                               for at in range(0, len(audited), FULL_QUERIES)])
    linked = expected > stored[audited]
    audited, expected = audited[linked], expected[linked]
    beam = FIRST_BEAM
    while len(audited) and beam <= WIDEST_BEAM:
        found = sum(np.bincount(query, minlength=len(audited)) for query, _ in _links(graph, exact, queries[audited], beam))
        if np.mean(found >= expected) >= LEAST_RECALL:
            break
        beam *= 2
    return _links(graph, exact, queries, beam)


def _query(queries: pa.Table, index: pa.Table) -> pa.Table:
    result = {"id": [], "n_links": [], "linked": []}
    if queries.num_rows and index.num_rows:
        graph, exact, ids, copies = _stored(index)
        own = queries.column("rep").to_numpy()
        group = np.arange(len(ids))
        # Links are reduced to counts and connections step by step: a large group has
        # far more pairs than memory holds.
        for query, rows in audited_links(graph, exact, _unit(_values(queries.column("embedding"))), np.isin(own, ids)):
            other = ids[rows] != own[query]
            for part, linked in zip(*_runs(query[other], rows[other])):
                groups, first = np.unique(group[linked], return_index=True)
                result["id"] += [int(own[part])] * len(groups)
                result["n_links"] += [int(copies[linked].sum())] + [0] * (len(groups) - 1)
                result["linked"] += ids[linked[first]].tolist()
                if len(groups) > 1:
                    group[np.isin(group, groups[1:])] = groups[0]
    return pa.table({name: pa.array(values, pa.int64()) for name, values in result.items()})


def _runs(query: np.ndarray, rows: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """Each query with its rows; ``query`` is sorted."""
    if not len(query):
        return [], []
    unique, first = np.unique(query, return_index=True)
    return unique.tolist(), np.split(rows, first[1:])


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector
    (``vec_id``, ``embedding``).

    Vectors are linked from a cosine of LEAST_COSINE on.  A component is named after
    its smallest id, which is kept.  Equal vectors are searched for once.

    A vector links with nothing if it is null, empty or zero or if a component is
    null or not finite.  Vectors of different lengths don't link.  Rows without an id
    link with nothing and are kept; repeated rows count as copies of each other.
    Other columns are ignored.
    """
    usable = vectors.select("vec_id", "embedding").where(_usable("embedding") & F.col("vec_id").isNotNull())
    distinct = staged(usable.groupBy("embedding").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    count = distinct.count()
    shards, blocks = max(LEAST_SHARDS, -(-count // SHARD_VECTORS)), max(1, -(-count // BLOCK_QUERIES))
    shard = F.struct(F.size("embedding").alias("size"), F.pmod(F.xxhash64("rep"), F.lit(shards)).alias("number"))
    every_shard = F.explode(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda n: F.struct(
        F.size("embedding").alias("size"), n.cast("long").alias("number"))))
    number = "struct<size:int,number:bigint>"
    indexes = staged(distinct.withColumn("shard", shard).groupBy("shard").applyInArrow(
        _index, f"shard {number}, piece long, data binary"), "vector-graphs")
    queries = distinct.select("rep", "embedding", every_shard.alias("shard"),
                              F.pmod(F.xxhash64("rep", F.lit("block")), F.lit(blocks)).alias("block"))
    to_blocks = indexes.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = staged(queries.groupBy("shard", "block").cogroup(to_blocks.groupBy("shard", "block")).applyInArrow(
        _query, "id long, n_links long, linked long"), "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    counts = found.groupBy(F.col("id").alias("rep")).agg(F.sum("n_links").alias("others"))
    named = distinct.join(counts, "rep", "left").join(components.withColumnRenamed("id", "rep"), "rep", "left") \
        .select("embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n"),
                F.coalesce("component", "rep").alias("component"))
    joined = vectors.select("vec_id", "embedding").join(named, "embedding", "left")
    has_id = F.col("vec_id").isNotNull()
    return joined.select(
        "vec_id", F.coalesce(F.when(has_id, F.col("n")), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.when(has_id, F.col("component")), F.col("vec_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
