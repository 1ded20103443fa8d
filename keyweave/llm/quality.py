"""Score document quality by pairwise ranking (a Bradley-Terry model).

The model learns from pairs of a preferred and a rejected document: the logistic
loss on the difference of their features gives each document a score such that
the chance of being preferred depends on the difference of two scores alone. The
threshold is the quantile of the scores of all labelled documents at the share of
rejected ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.hashing import text_groups, words_by_text
from keyweave.llm.sample import per_label
from keyweave.llm.text import read
from keyweave.session import ship_package

# Labelled documents of either quality that the model learns from, at most.
SAMPLE_PER_LABEL = 3000
PAIRS = 60_000
THRESHOLD = 0.3


def features(texts: list[bytes]) -> np.ndarray:
    """One row per text: its mix of characters, and how much it repeats itself."""
    hashes, bounds = words_by_text(texts)
    rows = np.zeros((len(texts), 128 + 6), np.float32)
    for i, text in enumerate(texts):
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        words = hashes[bounds[i]:bounds[i + 1]]
        size, n = max(len(text), 1), max(len(words), 1)
        lines = text.split(b"\n")
        rows[i, :128] = np.log1p(200 * counts[:128] / size)
        _, repeats = np.unique(words, return_counts=True)
        rows[i, 128:] = (
            np.log1p(200 * counts[65:91].sum() / size),
            np.log1p(200 * counts[128:].sum() / size),
            np.log1p(n),
            5 * np.count_nonzero(words[1:] == words[:-1]) / n,
            5 * (repeats.max(initial=0) / n if n >= 20 else 0),
            5 * (1 - len(set(lines)) / len(lines)),
        )
    return rows


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float          # the raw score at the threshold quantile

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; the threshold quantile lies at ``THRESHOLD``."""
        odds = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(self.raw(x) - self.cut + odds, -500, 500)))


def fit(preferred: np.ndarray, rejected: np.ndarray, pairs: int = PAIRS,
        steps: int = 300, rate: float = 0.3, penalty: float = 1e-3) -> QualityModel:
    """Learn from random pairs of a preferred and a rejected document.

    Without documents of both kinds there is nothing to rank: all score alike.
    """
    both = np.concatenate([preferred, rejected])
    mean = both.mean(axis=0) if len(both) else np.zeros(both.shape[1], np.float32)
    scale = both.std(axis=0) + 0.05 if len(both) else np.ones(both.shape[1], np.float32)
    model = QualityModel(mean, scale, np.zeros(both.shape[1], np.float32), 0.0)
    if not len(preferred) or not len(rejected):
        model.cut = 0.0 if len(rejected) else -2.0
        return model
    draw = np.random.default_rng(11)
    good, bad = (np.clip((x - mean) / scale, -8, 8) for x in (preferred, rejected))
    speed = np.zeros_like(model.weights)
    for _ in range(steps):
        i, j = draw.integers(len(good), size=pairs // 20), draw.integers(len(bad), size=pairs // 20)
        ahead = good[i] - bad[j]
        slope = -ahead.T @ (1 / (1 + np.exp(np.clip(ahead @ model.weights, -30, 30)))) / len(ahead)
        speed = 0.9 * speed - 0.1 * rate * (slope + penalty * model.weights)
        model.weights = model.weights + speed
    return model


def learn_quality(labelled: DataFrame, documents: DataFrame, per_quality: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit on at most ``per_quality`` rows (``doc_id``, ``quality`` 1 or 0) of either label.

    The threshold comes from all labelled documents.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, group in text_groups(batch):
                yield pa.RecordBatch.from_pydict({
                    "quality": part.column("quality"),
                    "x": pa.array([row.tobytes() for row in features(group)], pa.binary())})

    ship_package(documents.sparkSession)
    labelled = labelled.select("doc_id", F.col("quality").cast("int").alias("quality")).filter(
        "doc_id is not null and quality in (0, 1)")
    # The number of ids has a bound, so they are broadcast.
    ids = F.broadcast(per_label(labelled, "quality", "doc_id", per_quality))
    rows = (documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .join(ids, "doc_id").select("text", "quality").mapInArrow(encode, "quality int, x binary").collect())
    width = features([b""]).shape[1]
    sides = [np.array([np.frombuffer(x, np.float32) for x in sorted(bytes(r["x"]) for r in rows if r["quality"] == q)],
                      np.float32).reshape(-1, width) for q in (1, 0)]
    model = fit(*sides)
    if all(map(len, sides)):
        ranked = _map_texts(documents, model.raw).join(labelled, "doc_id")
        n, rejected = ranked.agg(F.count(F.lit(1)), F.sum(1 - F.col("quality"))).first()
        # Halfway between the last score below the quantile and the next one.
        places = [min((rejected + step) / n, 1.0) for step in (-0.5, 0.5)]
        model.cut = float(np.mean(ranked.agg(F.percentile_approx("score", places, 100_000)).first()[0]))
    return model


def _map_texts(documents: DataFrame, score: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` of every document, from the features of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, group in text_groups(batch):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "score": pa.array(score(features(group)).astype(float))})

    ship_package(documents.sparkSession)
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, score double"))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every document; null texts count as empty."""
    return _map_texts(documents, model.score).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels."""
    documents = read(spark, data_dir, "documents")
    model = learn_quality(read(spark, data_dir, "labels").filter(~held_out()), documents)
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
