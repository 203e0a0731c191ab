"""Near-duplicate documents by b-bit MinHash.

Of every document's distinct shingles, 200 hash functions each keep the minimum.
Minima in groups of five make 40 band keys; documents that share a key are
candidates.  Only the low four bits of the minima are stored.  Counting equal
nibbles, corrected for those equal by chance, estimates how similar two
documents are, and what may be similar enough is confirmed on the full sets.

Copies with equal sets are one document from the start.  Where many documents
share a band or a neighbourhood, they are compared in blocks of bounded size, and
only enough links to connect them leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import text_portions
from tillroll.llm.components import connected_components
from tillroll.llm.shingles import BASE, distinct_shingles, mixed
from tillroll.llm.staging import staged

# Documents are linked from this similarity (in percent) of their shingle sets on.
LEAST_PERCENT = 75

BANDS, BAND_MINIMA = 40, 5
MINIMA = BANDS * BAND_MINIMA

# Stored bits of each minimum; unequal minima agree in them by chance this often.
LOW_BITS = 4
CHANCE = 1 / (1 << LOW_BITS)

# Pairs estimated below this are not confirmed: the least similarity less four
# standard errors of the estimate.
LEAST_ESTIMATE = 0.62

# Most documents, and most shingles, that are compared with each other in one block.
BLOCK_DOCUMENTS = 4096
BLOCK_SHINGLES = 4_000_000

SKETCH = ("doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary")


def minima(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The minimum of every hash function (row) over each set (column); no set is empty."""
    random = np.random.default_rng(11)
    factors = random.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
    masks = random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.array([np.minimum.reduceat((short ^ mask) * factor, offsets[:-1])
                     for factor, mask in zip(factors, masks)])


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per set (row) and band (column)."""
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], least.shape[1], axis=1)
    for part in range(BAND_MINIMA):
        keys = keys * BASE + least[part::BAND_MINIMA]
    return mixed(keys).T


def packed_signatures(least: np.ndarray) -> np.ndarray:
    """The low bits of a set's minima, two to a byte, padded to whole 64-bit words."""
    low = (least & ((1 << LOW_BITS) - 1)).astype(np.uint8).T
    packed = low[:, ::2] | low[:, 1::2] << LOW_BITS
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Of a signature with others (rows of 64-bit words), or row with row."""
    unequal = one ^ others
    unequal |= unequal >> np.uint64(2)
    unequal |= unequal >> np.uint64(1)
    unequal &= np.uint64(0x1111111111111111)
    equal = 1 - np.bitwise_count(unequal).sum(axis=-1, dtype=np.int64) / MINIMA
    return (equal - CHANCE) / (1 - CHANCE)


def sketches(docs: DataFrame) -> DataFrame:
    """Size, fingerprint, band keys and signature of every document's shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_portions(batch.column(1)):
                ids = batch.column(0).slice(first, len(texts))
                shingles, offsets = distinct_shingles(texts)
                counts = np.diff(offsets)
                rows = np.flatnonzero(counts)
                prints = np.zeros((2, len(ids)), dtype=np.uint64)
                bands = np.zeros((len(ids), 0), dtype=np.int64)
                signatures = [None] * len(ids)
                if len(rows):
                    filled = np.append(offsets[:-1][rows], offsets[-1])
                    prints[0, rows] = np.add.reduceat(mixed(shingles), filled[:-1])
                    prints[1, rows] = np.add.reduceat(mixed(shingles ^ BASE), filled[:-1])
                    least = minima(shingles, filled)
                    bands = band_keys(least).view(np.int64)
                    for row, signature in zip(rows.tolist(), packed_signatures(least)):
                        signatures[row] = signature.tobytes()
                ends = np.concatenate([[0], np.cumsum((counts > 0) * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts), *map(pa.array, prints.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel())),
                     pa.array(signatures, pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return docs.select("doc_id", "text").mapInArrow(sketch, SKETCH)


def in_blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Deal the rows of each ``key`` out to cells, so that any two of them meet in
    one.  With one block there is one cell; with more, each pair of blocks is one."""
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    kept = [c for c in rows.columns if c != key]
    return rows.withColumn("blocks", blocks.cast("int")).select(
        F.col(key), F.explode(cells).alias("cell"), *kept) \
        .select(F.xxhash64(key, "cell").alias("cell"), *kept)


def in_cells(rows: DataFrame, links: Callable[[pa.RecordBatch], list[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Links ``a``, ``b`` that ``links`` finds in batches that hold whole cells."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_cells(batches):
            found = links(batch)
            if found:
                pairs = np.unique(np.concatenate([np.stack(p, axis=1) for p in found]), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    dealt = rows.repartition("cell").sortWithinPartitions("cell", "rep")
    return dealt.mapInArrow(find, "a long, b long")


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut only between cells; ``batches`` are sorted by cell."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        cut = int(np.searchsorted(cells, cells[-1]))
        if waiting and (cut or cells[0] != waiting[0].column("cell")[-1].as_py()):
            first = int(np.searchsorted(cells, waiting[0].column("cell")[-1].as_py(), side="right"))
            yield pa.concat_batches([*waiting, batch.slice(0, first)])
            waiting, batch, cut = [], batch.slice(first), cut - first
        if cut > 0:
            yield batch.slice(0, cut)
            batch = batch.slice(cut)
        waiting.append(batch)
    if waiting:
        yield pa.concat_batches(waiting)


def _signature_words(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint64) \
        .reshape(batch.num_rows, -1)


def _cell_bounds(batch: pa.RecordBatch) -> np.ndarray:
    cells = batch.column("cell").to_numpy()
    return np.concatenate([[0], np.flatnonzero(np.diff(cells)) + 1, [len(cells)]])


def connecting_links(signatures: np.ndarray, confirm: Callable[[int, np.ndarray], np.ndarray] | None = None
                     ) -> list[tuple[int, int]]:
    """Links that connect whatever is connected in a block, without all pairs.

    Every row is compared with all later ones that it is not connected with yet.
    ``confirm`` picks the linked ones among those that may be similar enough.
    """
    group = np.arange(len(signatures))
    links = []
    for i in range(len(signatures) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        near = others[estimated_similarity(signatures[i], signatures[others]) >= LEAST_ESTIMATE]
        for j in (confirm(i, near) if confirm and len(near) else near).tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((i, j))
    return links


def _similar_in_band(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    reps, signatures, bounds = batch.column("rep").to_numpy(), _signature_words(batch), _cell_bounds(batch)
    sizes = np.diff(bounds)
    ends = np.repeat(bounds[1:], sizes)
    small = np.repeat(sizes <= 8, sizes)
    found = []
    for step in range(1, 8):
        i = np.flatnonzero(small & (np.arange(len(reps)) + step < ends))
        i = i[estimated_similarity(signatures[i], signatures[i + step]) >= LEAST_ESTIMATE]
        if len(i):
            found.append((reps[i], reps[i + step]))
    for start, end in zip(bounds[:-1][sizes > 8].tolist(), bounds[1:][sizes > 8].tolist()):
        if links := connecting_links(signatures[start:end]):
            i, j = np.array(links).T + start
            found.append((reps[i], reps[j]))
    return found


def _confirmed(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    reps, signatures = batch.column("rep").to_numpy(), _signature_words(batch)
    found = []
    bounds = _cell_bounds(batch)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        portions = [distinct_shingles(texts) for _, texts in
                    text_portions(batch.column("text").slice(start, end - start))]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in portions])
        shingles = np.concatenate([found for found, _ in portions])
        _, numbers = np.unique(shingles, return_inverse=True)
        sets = np.split(numbers, np.cumsum(sizes)[:-1])
        marked = np.zeros(len(shingles) + 1, dtype=bool)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            marked[sets[i]] = True
            shared = np.array([np.count_nonzero(marked[sets[j]]) for j in others.tolist()])
            marked[sets[i]] = False
            return others[100 * shared >= LEAST_PERCENT * (sizes[i] + sizes[others] - shared)]

        if links := connecting_links(signatures[start:end], linked):
            i, j = np.array(links).T + start
            found.append((reps[i], reps[j]))
    return found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document
    (``doc_id``, ``text``).

    Documents are linked when their shingle sets share at least LEAST_PERCENT of
    their union; a component is named after its smallest id, which is kept.

    Texts that are null or have no words have no shingles and link with nothing.
    Rows without an id link with nothing and are kept.  Rows that repeat an id are
    one document and are kept or not together.  Other columns are ignored.
    """
    sketched = staged(sketches(docs), "sketches")
    sets = ["set_a", "set_b", "n_shingles"]
    with_words = sketched.where("n_shingles > 0 and doc_id is not null")
    distinct = staged(with_words.groupBy(*sets).agg(
        F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("signature").alias("signature")),
        "distinct-sets")
    in_bands = distinct.select("rep", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    candidates = in_bands.join(shared, "band").join(distinct.select("rep", "signature"), "rep")
    near = in_cells(in_blocks(candidates, "band", F.ceil(F.col("size") / (BLOCK_DOCUMENTS // 2))
                              * (F.col("size") > BLOCK_DOCUMENTS).cast("int")
                              + (F.col("size") <= BLOCK_DOCUMENTS).cast("int")), _similar_in_band)
    groups = staged(connected_components(near).select(F.col("id").alias("rep"), "component"), "near-groups")
    confirmed = in_cells(_texts_by_group(docs, distinct, groups), _confirmed)
    linked = connected_components(confirmed)
    names = distinct.select(*sets, "rep").join(linked, distinct["rep"] == linked["id"], "left") \
        .select(*sets, F.coalesce("component", "rep").alias("component"))
    able = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    named = sketched.where(able).select("doc_id", *sets).join(names, sets).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"),
        (F.col("doc_id") == F.col("component")).alias("kept"))
    return named.unionByName(sketched.where(~able).select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept")))


def _texts_by_group(docs: DataFrame, distinct: DataFrame, groups: DataFrame) -> DataFrame:
    """Text and signature of each document that has a near one, in cells by group."""
    known = groups.join(distinct.select("rep", "n_shingles", "signature"), "rep")
    sizes = known.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("weight"))
    small = (F.col("n") <= BLOCK_DOCUMENTS) & (F.col("weight") <= BLOCK_SHINGLES)
    blocks = F.when(small, F.lit(1)).otherwise(F.greatest(
        F.ceil(F.col("n") * 2 / BLOCK_DOCUMENTS), F.ceil(F.col("weight") * 2 / BLOCK_SHINGLES)))
    wanted = known.join(sizes, "component").select("rep", "signature", "component", blocks.alias("parts"))
    # Few documents have a near one.  Their ids alone are small enough to be sent to the
    # texts far longer than the signatures are, so the other texts aren't shuffled.
    texts = docs.select(F.col("doc_id").alias("rep"), "text") \
        .join(groups.select("rep"), "rep", "left_semi").join(wanted, "rep")
    dealt = in_blocks(texts, "component", F.col("parts"))
    return dealt.select("cell", "rep", "signature", "text")
