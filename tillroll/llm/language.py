"""Language identification from averaged subword embeddings.

A text is the bag of its byte n-grams, hashed into a fixed number of buckets.
Every bucket has an embedding; their average goes through a linear softmax.
Both layers are trained together by stochastic gradient descent.  Since the
network is linear up to the softmax, a trained model is one table of scores
per bucket and language, and a whole text is scored by averaging table rows.

Predictions whose confidence lies under a calibrated threshold are rejected.
Confidence only says which of the learned languages fits best, though, and can be
high for a text in none of them.  A text is therefore also rejected when its
n-grams are too rare in the language it was given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import text_bytes, text_portions

UNDETERMINED = "und"

BUCKETS = 1 << 16
NGRAM_BYTES = (2, 4)
DIMENSIONS = 16

# About so many labelled documents of each language are used for training.
TRAINING_DOCUMENTS = 600

# A fifth of them is kept apart, to calibrate confidence and rejection.
CALIBRATION_SHARE = 5

# Accepted predictions are to be right this often on the calibration documents.
ACCEPTED_ACCURACY = 0.99

# The share of n-grams that may be any at all when their rarity is measured.
ANY_NGRAM = 0.1

# Share of calibration documents that may lie beyond the ends of what is usual.
OUTLIERS = 0.01

EPOCHS = 6
LEARNING_RATE = 4.0

PREDICTION = "lang_pred string, score double, accepted boolean"


def ngram_buckets(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the n-gram of ``size`` bytes that starts at each byte, A-Z
    counting as a-z; the last ``size - 1`` bytes start none."""
    lower = data.astype(np.uint32)
    lower += ((data >= 65) & (data <= 90)) * np.uint32(32)
    count = max(0, len(data) - size + 1)
    gram = np.full(count, size, dtype=np.uint32)
    for i in range(size):
        gram *= np.uint32(0x01000193)
        gram ^= lower[i:i + count]
    gram *= np.uint32(0x9E3779B1)
    return gram >> np.uint32(16)


def subword_shares(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and the share of its n-grams in each."""
    data = np.frombuffer(text, dtype=np.uint8)
    counts = np.bincount(np.concatenate([ngram_buckets(data, n) for n in NGRAM_BYTES]),
                         minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets.astype(np.int32), (counts[buckets] / max(1, counts.sum())).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Score table (languages x buckets), offsets, and the least accepted confidence;
    how familiar each bucket is in each language, and the least accepted average."""

    languages: tuple[str, ...]
    table: np.ndarray
    offsets: np.ndarray
    threshold: float
    familiar: np.ndarray
    least_familiar: float

    def confidences(self, logits: np.ndarray) -> np.ndarray:
        exp = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp / exp.sum(axis=1, keepdims=True)

    def score_texts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
        """Confidence in each language, and how familiar the n-grams are in it, for the
        texts at ``starts`` to ``ends`` of ``data``."""
        tables = [*self.table, *self.familiar]
        sums = np.zeros((len(starts), len(tables)))
        grams = np.zeros(len(starts))
        for size in NGRAM_BYTES:
            last = np.maximum(starts, ends - size + 1)
            buckets = ngram_buckets(data, size)
            for j, table in enumerate(tables):
                running = np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)])
                top = len(running) - 1
                sums[:, j] += running[np.minimum(last, top)] - running[np.minimum(starts, top)]
            grams += last - starts
        logits, familiar = np.split(sums / np.maximum(1, grams)[:, None], 2, axis=1)
        return self.confidences(logits + self.offsets), familiar


def _sampled(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language, chosen by a hash of the id."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled.limit(0)
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(per_language / n))
                         for lang, n in sorted(counts.items())])
    return labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30) < share)


def train_language_model(docs: DataFrame, learnable: Column,
                         per_language: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Train on the documents (``doc_id``, ``text``, ``lang``) for which
    ``learnable`` holds; rows without a text, a language or an id are left out.

    Tasks turn about ``per_language`` documents of each language into shares
    of buckets; only these reach the training loop.  Returns None when nothing
    is labelled.
    """

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [subword_shares(text.encode()) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"),
                 pa.array([b for b, _ in found], pa.list_(pa.int32())),
                 pa.array([s for _, s in found], pa.list_(pa.float32()))],
                ["doc_id", "lang", "buckets", "shares"])

    labelled = docs.where(learnable).select("doc_id", "text", "lang").dropna()
    rows = _sampled(labelled, per_language).mapInArrow(
        shares, "doc_id long, lang string, buckets array<int>, shares array<float>").toArrow()
    rows = sorted(rows.to_pylist(), key=lambda r: (r["doc_id"], r["lang"]))
    return _fit(rows) if rows else None


def _fit(rows: list[dict]) -> LanguageModel:
    languages = tuple(sorted({r["lang"] for r in rows}))
    random = np.random.default_rng(7)
    examples = [(np.array(r["buckets"]), np.array(r["shares"], dtype=np.float32),
                 languages.index(r["lang"])) for r in rows]
    random.shuffle(examples)
    held, train = examples[::CALIBRATION_SHARE], [
        e for i, e in enumerate(examples) if i % CALIBRATION_SHARE]
    train = train or held
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    offsets = np.zeros(len(languages), dtype=np.float32)
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(train)):
            buckets, shares, label = train[i]
            average = shares @ embeddings[buckets]
            logits = average @ softmax + offsets
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            into = softmax @ error
            softmax -= rate / 4 * np.outer(average, error)
            offsets -= rate / 100 * error
            # A bucket holds a small share of a text; its step makes up for that.
            embeddings[buckets] -= rate * 10 * np.outer(shares, into)
    table = (embeddings @ softmax).T
    logits = np.array([table[:, b] @ s + offsets for b, s, _ in held])
    labels = np.array([label for _, _, label in held])
    scale = _temperature(logits, labels)
    familiar = _familiarity(train, len(languages))
    model = LanguageModel(languages, np.ascontiguousarray(table * scale), offsets * scale, 0.0, familiar,
                          _least_familiar(np.array([familiar[:, b] @ s for b, s, _ in held]), labels))
    confidence = model.confidences(logits * scale)
    return replace(model, threshold=_least_accepted(confidence.max(axis=1), confidence.argmax(axis=1) == labels))


def _familiarity(examples: list[tuple[np.ndarray, np.ndarray, int]], languages: int) -> np.ndarray:
    """By language and bucket, the logarithm of how much more often its n-grams occur
    than if all buckets were alike."""
    shares = np.zeros((languages, BUCKETS))
    for buckets, share, label in examples:
        shares[label, buckets] += share
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-9)
    return np.log2((1 - ANY_NGRAM) * BUCKETS * shares + ANY_NGRAM).astype(np.float32)


def _least_familiar(familiar: np.ndarray, labels: np.ndarray) -> float:
    """The familiarity from which on a text belongs to a language.

    It lies halfway between documents in their own language and the same documents
    in the best of the others, which shows how a language looks that was not learned.
    Where these overlap, or with a single language, it lies where the former end.
    """
    own = np.arange(familiar.shape[1]) == labels[:, None]
    least = float(np.quantile(familiar[own], OUTLIERS))
    if familiar.shape[1] == 1:
        return least
    strange = float(np.quantile(np.where(own, -np.inf, familiar).max(axis=1), 1 - OUTLIERS))
    return min(least, (least + strange) / 2)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The factor on all logits under which the labels are most likely."""
    def loss(scale: float) -> float:
        z = logits * scale
        z = z - z.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), labels]))

    return min((2.0 ** (k / 2) for k in range(-6, 7)), key=loss)


def _least_accepted(confidence: np.ndarray, right: np.ndarray) -> float:
    """The lowest confidence from which on predictions are right often enough."""
    order = np.argsort(-confidence, kind="stable")
    accuracy = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(accuracy >= ACCEPTED_ACCURACY)
    if not len(enough):
        return 1.0
    return 0.0 if enough[-1] == len(order) - 1 else float(confidence[order[enough[-1]]])


def language_of(model: LanguageModel | None, spark):
    """A column function from texts to (lang_pred, score, accepted).

    Null texts and texts without a letter are ``und`` with score 0 and are not
    accepted; so is every text when there is no model.  Texts in no learned language
    get the nearest one and are not accepted.  Whole texts count.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        accepted = np.zeros(len(texts), dtype=bool)
        if model is not None:
            for first, portion in text_portions(texts):
                data, starts, ends, rows = _with_letters(portion)
                if not len(rows):
                    continue
                confidence, familiar = model.score_texts(data, starts, ends)
                best = confidence.argmax(axis=1)
                for row, j in zip(rows.tolist(), best.tolist()):
                    names[first + row] = model.languages[j]
                scores[first + rows] = confidence.max(axis=1)
                accepted[first + rows] = ((confidence.max(axis=1) >= model.threshold)
                                          & (familiar[np.arange(len(rows)), best] >= model.least_familiar))
        return pa.StructArray.from_arrays([pa.array(names), pa.array(scores), pa.array(accepted)],
                                          ["lang_pred", "score", "accepted"])

    return predict


def _with_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the texts, and start, end and row of each that has a letter."""
    data, offsets = text_bytes(texts)
    letters = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122))])
    has = letters[offsets[1:]] > letters[offsets[:-1]]
    for row in np.flatnonzero(~has & (np.diff(offsets) > 0)).tolist():
        has[row] = any(map(str.isalpha, texts[row].as_py() or ""))
    if texts.null_count:
        has &= texts.is_valid().to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(has)
    return data, offsets[:-1][rows], offsets[1:][rows], rows


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``accepted`` of every
    document; only its text is looked at.  See ``language_of`` for odd texts."""
    found = language_of(model, docs.sparkSession)("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
