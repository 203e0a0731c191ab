"""Document quality learned from labels, through random-indexing word vectors.

Every token has a slot, chosen by its hash, and every slot a fixed random index
vector with few entries.  The vector of a slot is the sum of the index vectors
of the tokens found around it in the whole corpus, so tokens used alike get
vectors alike.  A document is the average of its tokens' vectors.  A two-layer
network turns it into a probability, whose temperature is set on labelled
documents that the network has not seen.

The first layer is linear in the average, so it is applied to the slots once:
a document then costs one table row for each token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import text_bytes, text_portions
from tillroll.llm.tokens import byte_class, run_hashes

SLOT_BITS = 14
SLOTS = 1 << SLOT_BITS
DIMENSIONS = 32

# Entries other than zero in an index vector, and how far a context reaches.
INDEX_ENTRIES = 2
REACH = 2

# A word that repeats the word before it has this slot.
AGAIN = 0

# About so many documents of each label are used for training.
TRAINING_DOCUMENTS = 2000

# One in so many of them is kept apart to set the temperature.
CALIBRATION_SHARE = 5

# So many average tokens are added to each document, so that a few odd words
# don't decide about a short one.
PRIOR_TOKENS = 4

HIDDEN = 16
EPOCHS = 60
BATCH = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4

SPACES, DIGITS, LETTERS, SYMBOLS = range(4)


def _kinds() -> np.ndarray:
    kinds = np.full(256, SYMBOLS, dtype=np.uint8)
    kinds[byte_class(b" \t\n\v\f\r")] = SPACES
    kinds[byte_class(b"0123456789")] = DIGITS
    kinds[[b for b in range(256) if b >= 128 or chr(b).isalpha()]] = LETTERS
    return kinds


KINDS = _kinds()


def token_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all tokens in a row and the offsets of the texts in them.

    A token is a longest run of letters, digits or symbols.  Best called with a
    portion of a column.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.empty(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    kinds = KINDS[data]
    begins = np.append(True, kinds[1:] != kinds[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    filled = kinds[starts] != SPACES
    starts, ends = starts[filled], ends[filled]
    hashes = run_hashes(data, starts, ends)
    slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    first = np.searchsorted(starts, offsets)
    words = np.flatnonzero(kinds[starts] == LETTERS)
    text = np.searchsorted(first, words, side="right")
    again = (hashes[words[1:]] == hashes[words[:-1]]) & (text[1:] == text[:-1])
    slots[words[1:][again]] = AGAIN
    return slots, first


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Of every slot, the dimensions of its index vector's entries and their signs."""
    random = np.random.default_rng(11)
    return (random.integers(0, DIMENSIONS, (SLOTS, INDEX_ENTRIES)),
            random.choice([-1.0, 1.0], (SLOTS, INDEX_ENTRIES)))


def context_sums(slots: np.ndarray, offsets: np.ndarray, dimensions: np.ndarray,
                 signs: np.ndarray) -> np.ndarray:
    """For each slot the sum of the index vectors found around its tokens, and in the
    last column how many tokens it has."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    places, weights = [], []
    for distance in range(1, REACH + 1):
        near = np.flatnonzero(text[distance:] == text[:-distance])
        before, after = slots[near], slots[near + distance]
        for token, context in ((before, after), (after, before)):
            places.append((token[:, None] * DIMENSIONS + dimensions[context]).ravel())
            weights.append(signs[context].ravel())
    sums = np.bincount(np.concatenate(places), np.concatenate(weights), SLOTS * DIMENSIONS)
    return np.column_stack([sums.reshape(SLOTS, DIMENSIONS), np.bincount(slots, minlength=SLOTS)])


def slot_vectors(sums: np.ndarray) -> np.ndarray:
    """Vectors of length one, less the corpus average."""
    vectors, counts = sums[:, :-1], sums[:, -1]
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors - counts @ vectors / max(1.0, counts.sum())


def pooled(table: np.ndarray, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The average table row of each text's tokens."""
    rows = table[slots]
    sums = np.zeros((len(offsets) - 1, table.shape[1]))
    for text, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b > a:
            sums[text] = np.ones(b - a, dtype=table.dtype) @ rows[a:b]
    return sums / (np.diff(offsets) + PRIOR_TOKENS)[:, None]


@dataclass(frozen=True)
class QualityModel:
    """The first layer applied to every slot, and the rest of the network."""

    table: np.ndarray
    offset: np.ndarray
    output: np.ndarray
    output_offset: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is a good document."""
        found = [pooled(self.table, *token_slots(portion)) for _, portion in text_portions(texts)]
        if not found:
            return np.empty(0)
        hidden = np.maximum(np.concatenate(found) + self.offset, 0)
        return _logistic(hidden @ self.output + self.output_offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def corpus_vectors(docs: DataFrame) -> np.ndarray:
    """The vectors of all slots from all texts of ``docs``.  Each task sums up its
    own texts first, so the shuffle grows with tasks, not with tokens."""
    dimensions, signs = index_vectors()
    names = [f"sum_{i}" for i in range(DIMENSIONS)] + ["tokens"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS, DIMENSIONS + 1))
        for batch in batches:
            for _, portion in text_portions(batch.column(0)):
                total += context_sums(*token_slots(portion), dimensions, signs)
        used = np.flatnonzero(total[:, -1])
        columns = [pa.array(column) for column in total[used].astype(np.int64).T]
        yield pa.RecordBatch.from_arrays([pa.array(used), *columns], ["slot", *names])

    found = docs.select("text").mapInArrow(sums, ", ".join(f"{name} long" for name in ["slot", *names]))
    found = found.groupBy("slot").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    total = np.zeros((SLOTS, DIMENSIONS + 1))
    total[found["slot"].to_numpy()] = np.column_stack([found[name].to_numpy() for name in names])
    return slot_vectors(total)


def _sampled(labelled: DataFrame, per_label: int) -> tuple[DataFrame, dict[int, int]]:
    """About ``per_label`` rows of each label, chosen by a hash of the id, and how many
    there are of each in all."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, per_label / max(1, counts.get(1, 0))).otherwise(
        per_label / max(1, counts.get(0, 0)))
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(place < share), counts


def train_quality_model(docs: DataFrame, labels: DataFrame, learnable: Column,
                        per_label: int = TRAINING_DOCUMENTS) -> QualityModel | None:
    """Train on the texts of ``docs`` (``doc_id``, ``text``) and on the ``labels``
    (``doc_id``, ``quality`` of 0 or 1) for which ``learnable`` holds.

    Word vectors come from all texts.  The network is fitted on about ``per_label``
    documents of each label, each weighted so that the labels keep their shares.
    Rows without an id, text or label teach nothing.  Returns None unless there
    are documents of both labels.
    """
    vectors = corpus_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, portion in text_portions(batch.column("text")):
                found = pooled(shared.value, *token_slots(portion))
                rows = batch.slice(first, len(portion))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("label"), pa.array(found.tolist(), pa.list_(pa.float64()))],
                    ["doc_id", "label", "features"])

    labelled = labels.where(learnable & F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("long").alias("label")).where("doc_id is not null")
    sample, counts = _sampled(labelled, per_label)
    # The sample is small at any size of the corpus, so the texts need not be shuffled.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id") \
        .select(F.col("doc_id").cast("long"), "label", "text") \
        .mapInArrow(features, "doc_id long, label long, features array<double>").toArrow()
    rows = sorted(rows.to_pylist(), key=lambda r: (r["doc_id"], r["label"], r["features"]))
    found = np.array([r["label"] for r in rows])
    if len(set(found.tolist())) < 2:
        return None
    weights = np.array([counts[0], counts[1]]) / np.bincount(found)
    return fit(vectors, np.array([r["features"] for r in rows]), found, weights[found] / weights[found].mean())


def fit(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> QualityModel:
    """The network for pooled ``features``, trained by stochastic gradient descent with
    moment estimates, and calibrated on documents kept apart."""
    random = np.random.default_rng(5)
    order = random.permutation(len(labels))
    held, train = order[::CALIBRATION_SHARE], np.delete(order, np.s_[::CALIBRATION_SHARE])
    train = train if len(train) else held
    centre, scale = features[train].mean(axis=0), features[train].std(axis=0) + 1e-6
    x = (features - centre) / scale
    layers = [random.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    means, squares = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    step = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(train), -(-len(train) // BATCH)):
            hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            error = (_logistic(hidden @ layers[2] + layers[3]) - labels[rows]) * weights[rows] / len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[rows].T @ back + WEIGHT_DECAY * layers[0], back.sum(axis=0),
                      hidden.T @ error + WEIGHT_DECAY * layers[2], error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                means[i] += 0.1 * (slope - means[i])
                squares[i] += 0.001 * (slope * slope - squares[i])
                layers[i] = layers[i] - LEARNING_RATE * (means[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    logits = np.maximum(x[held] @ layers[0] + layers[1], 0) @ layers[2] + layers[3]
    factor = _calibrated(logits, labels[held], weights[held])
    first = layers[0] / scale[:, None]
    return QualityModel((vectors @ first).astype(np.float32), layers[1] - centre @ first,
                        layers[2] * factor, float(layers[3][0] * factor))


def _calibrated(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The factor on the logits (one over the temperature) that makes the labels likeliest."""
    def loss(factor: float) -> float:
        z = logits * factor
        return float(np.mean(weights * (np.logaddexp(0, z) - z * labels)))

    return min((2.0 ** (k / 2) for k in range(-8, 3)), key=loss)


def quality_of(model: QualityModel | None, spark):
    """A column function from texts to the probability that a document is good.

    A null text counts as empty.  An empty text gets the score of an average one.
    Without a model all scores are 0.5.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array(np.full(len(texts), 0.5))
        return pa.array(shared.value.probabilities(texts))

    return score
