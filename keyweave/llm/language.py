"""Identify the language of texts with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit, on byte
n-grams, predicts it; the language whose codeword costs the least loss over all
bits wins, so a few wrong bits are corrected by the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.hashing import ngram_counts, text_groups
from keyweave.llm.sample import per_label
from keyweave.llm.text import read
from keyweave.session import ship_package

NGRAM = 3
BINS = 2048
UNKNOWN = "und"
# Texts of each language that the classifiers learn from, at most.
SAMPLE_PER_LANGUAGE = 400


def features(texts: list[bytes]) -> np.ndarray:
    """One row per text: square roots of the n-gram shares, which have length 1."""
    counts = np.stack([ngram_counts(t, NGRAM, BINS) for t in texts]).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@cache
def codewords(classes: int, draws: int = 200) -> np.ndarray:
    """A codeword of -1 and 1 for each class.

    Up to 5 classes get every way to split them in two. More get random splits, about ten
    for each doubling of the number of classes: of several draws with a fixed seed, the one
    whose two closest codewords differ in the most bits.
    """
    if classes <= 5:
        splits = np.arange(1, 1 << max(classes - 1, 0))
        return np.where(splits[None, :] >> np.arange(classes)[:, None] & 1, 1, -1)
    width = int(10 * np.log2(classes))
    drawn = np.random.default_rng(7).choice([-1, 1], size=(draws, classes, width))
    alike = [(words @ words.T - 2 * width * np.eye(classes, dtype=int)).max() for words in drawn]
    return drawn[int(np.argmin(alike))]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray      # n-gram bins x bits
    bias: np.ndarray         # bits

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The share of each language in the decision, one row per text."""
        margins = x @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * codewords(len(self.languages))[None]).sum(axis=2)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return share / share.sum(axis=1, keepdims=True)


def fit(x: np.ndarray, labels: list[str], steps: int = 400, rate: float = 8.0,
        penalty: float = 1e-5) -> LanguageModel:
    """Logistic classifiers for all bits, by gradient descent with momentum."""
    languages = sorted(set(labels))
    rows = np.array([languages.index(label) for label in labels], int)
    share = 1 / np.maximum(np.bincount(rows, minlength=len(languages)), 1)
    importance = (share[rows] / max(len(languages), 1))[:, None].astype(np.float32)
    target = codewords(len(languages))[rows].astype(np.float32) if languages else np.zeros((0, 0), np.float32)
    weights, bias = np.zeros((BINS, target.shape[1]), np.float32), np.zeros(target.shape[1], np.float32)
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps if target.size else 0):
        slope = -target * importance / (1 + np.exp(np.clip(target * (x @ weights + bias), -30, 30)))
        speed = 0.9 * speed - rate * (x.T @ slope + penalty * weights)
        bias_speed = 0.9 * bias_speed - 0.1 * rate * slope.sum(axis=0)
        weights, bias = weights + speed, bias + bias_speed
    return LanguageModel(languages, weights, bias)


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` rows (``doc_id``, ``text``, ``lang``) of each language."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, group in text_groups(batch):
                yield pa.RecordBatch.from_pydict({
                    "lang": part.column("lang"),
                    "x": pa.array([row.tobytes() for row in features(group)], pa.binary())})

    ship_package(labelled.sparkSession)
    ids = per_label(labelled.filter("lang is not null and text is not null").select("doc_id", "lang"),
                    "lang", "doc_id", per_language)
    # The number of ids has a bound, so they are broadcast.
    rows = (labelled.filter("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(ids), "doc_id").select("text", "lang")
            .mapInArrow(encode, "lang string, x binary").collect())
    rows.sort(key=lambda r: (r["lang"], bytes(r["x"])))
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows], np.float32).reshape(len(rows), BINS)
    return fit(x, [r["lang"] for r in rows])


def identify_languages(documents: DataFrame, model: LanguageModel, min_lead: float = 0.2) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if no language was learned. A text is ambiguous if its best language leads the
    next by less than ``min_lead``.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN])
        for batch in batches:
            for part, group in text_groups(batch):
                known = np.array(part.column("has_letter").to_pylist(), bool) & bool(model.languages)
                best, score, lead = np.full(len(group), -1), np.zeros(len(group)), np.zeros(len(group))
                for start in range(0, len(group), 1024) if model.languages else ():
                    shares = model.decode(features(group[start:start + 1024]))
                    ranked = np.sort(shares, axis=1)[:, ::-1]
                    best[start:start + 1024] = shares.argmax(axis=1)
                    score[start:start + 1024] = ranked[:, 0]
                    lead[start:start + 1024] = ranked[:, 0] - (ranked[:, 1] if shares.shape[1] > 1 else 0)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "lang_pred": pa.array(names[np.where(known, best, -1)].tolist(), pa.string()),
                    "score": pa.array(np.where(known, score, 0.0)),
                    "ambiguous": pa.array(~known | (lead < min_lead))})

    ship_package(documents.sparkSession)
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                             F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("has_letter"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean"))


def learn_from_two_thirds(documents: DataFrame) -> LanguageModel:
    """A model from the documents that are not held out."""
    return learn_languages(documents.filter(~held_out()))


def held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from two thirds of them."""
    documents = read(spark, data_dir, "documents")
    return identify_languages(documents, learn_from_two_thirds(documents)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
