"""A text-quality score learned from trusted good documents and unlabelled ones.

Trusted examples of good text are easy to come by, examples of every kind of bad text are not. The classifier therefore
learns from positives and unlabelled documents alone: the unlabelled ones stand for all text, and what the positives
contribute to them, by the share of good text, is taken off again. That difference is kept from going below zero, as a
flexible model would otherwise drive it there by learning its examples by heart (non-negative unbiased risk).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.llm.settled import settle

MARKS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)
#: Rows of each kind that a fit brings to the session's own process at most.
POSITIVES = 20_000
UNLABELLED = 40_000
KEEP_FROM = 0.3


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def text_features(text: str) -> np.ndarray:
    """What a text is made of: letters, marks, repetition and lengths; 42 numbers, also for an empty text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n, n_words = max(1, len(raw)), max(1, len(words))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    lines = raw.split(b"\n")
    pairs = len(set(zip(words, words[1:])))
    shares = np.array([
        upper / max(1, upper + lower), counts[48:58].sum() / n, counts[128:].sum() / n, (counts[32] + counts[10]) / n,
        len(set(words)) / n_words, pairs / max(1, len(words) - 1), len(set(lines)) / len(lines)])
    sizes = np.log1p([len(raw), len(words) / len(lines), n / n_words])
    return np.concatenate([np.sqrt(shares), sizes, np.sqrt(counts[MARKS] / n)]).astype(np.float32)


def with_features(docs: DataFrame) -> DataFrame:
    """doc_id and features of each of ``docs`` (doc_id, text); a null text counts as empty."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float32()))], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(described, f"doc_id {kind}, features array<float>")


def _inputs(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = np.clip((features - mean) / scale, -6, 6)
    return np.hstack([x, x * x / 6, np.ones((len(x), 1))])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, decay: float = 1e-3) -> Model:
    """Minimise the non-negative risk of a logistic model over standardised features and their squares."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = _inputs(positive, mean, scale), _inputs(unlabelled, mean, scale)
    weights, speed, size = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
    for step in range(1, steps + 1):
        on_p, on_u = 1 / (1 + np.exp(-p @ weights)), 1 / (1 + np.exp(-u @ weights))
        good = -prior * (1 - on_p) @ p / len(p)
        bad = on_u @ u / len(u) - prior * on_p @ p / len(p)
        risk = -np.log1p(-np.minimum(on_u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(on_p, 1 - 1e-12)).mean()
        slope = (good + bad if risk >= 0 else -bad) + decay * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope * slope
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return Model(mean, scale, weights)


def predict(model: Model, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-_inputs(features, model.mean, model.scale) @ model.weights))


def held_out() -> F.col:
    """Whether a document is kept from every fit: one in five, by a checksum of its id; never those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _sample(rows: DataFrame, most: int) -> np.ndarray:
    """The features of about ``most`` rows, chosen by a hash of them; never more."""
    share = min(1.0, 0.97 * most / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", "features"), F.lit(1_000_000)) < round(share * 1_000_000))
    table = chosen.select("features").limit(most).toArrow().column(0)
    width = len(text_features(""))
    return np.asarray(table.combine_chunks().flatten(), dtype=np.float64).reshape(-1, width) if len(table) else np.empty((0, width))


def learn_quality(described: DataFrame, labels: DataFrame) -> Model | None:
    """Fit a model to rows of ``with_features`` and ``labels`` (doc_id, quality); none without a positive document.

    Held-out documents and their labels are left aside. Labels with quality 1 are the trusted positives, and the share of 1
    among all labels with a quality is the estimated share of good text. Labels that are null or belong to no document change
    nothing. A fit brings at most ``POSITIVES`` and ``UNLABELLED`` rows of features to the session's process.
    """
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    learnable = described.where(~held_out())
    positive = _sample(learnable.join(known.where("quality = 1").select("doc_id"), "doc_id", "left_semi"), POSITIVES)
    if len(positive):
        return fit(positive, _sample(learnable, UNLABELLED), min(max(prior, 0.05), 0.95))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text): doc_id, held_out and score, a row per document.

    A score near 1 means good text, and without any positive label every score is 0.5. A null text counts as empty, and an
    empty text gets a score like any other.
    """
    described = settle(with_features(docs), "text-features")
    model = learn_quality(described, labels)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.asarray(batch.column(2).flatten(), dtype=np.float64).reshape(batch.num_rows, -1)
            scores = predict(model, features) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], ["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return described.select("doc_id", held_out().alias("held_out"), "features").mapInArrow(
        scored, f"doc_id {kind}, held_out boolean, score double")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, as they are; all of them without any positive label."""
    model = learn_quality(settle(with_features(docs), "text-features"), labels)
    if not model:
        return docs

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = batch.column(batch.schema.get_field_index("text"))
                scores = predict(model, np.stack([text_features(text.as_py() or "") for text in texts]))
                yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(kept, docs.schema)
