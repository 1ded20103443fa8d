"""Score texts with a bigram model smoothed by deleted interpolation.

The probability of a word mixes three estimates: its share after the word before
it, its share of all words, and an equal share for each known word and one unknown
one. The weights depend on how frequent the word before is. They are learned by
expectation-maximisation on documents deleted from the counts.

All n-grams of the corpus are counted, and every text needs the counts of its own.
Texts are cut into blocks. A block asks for each of its distinct n-grams once, in
one message to each range of hashes; the task that holds a range adds up what all
blocks have seen and answers each. So frequent words cost a block one number, and
no task or broadcast holds the whole model.

Blocks are cut twice, to ask and to score, so ``documents`` must return its rows in
the same order each time, as a table does. If it doesn't, scoring fails.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.hashing import mix, text_groups, words_by_text
from keyweave.llm.text import read
from keyweave.session import ship_package, stage

BLOCK_BYTES = 4 << 20
# Bytes of text for each range of hashes, about a million n-grams to count.
RANGE_BYTES = 8 << 20
END = np.uint64(1)     # stands for the end of a text, and for what comes before its first word
# One learned document in so many is deleted from the counts to learn the weights.
DELETED = 8
STEPS_PER_OCTAVE = 4   # how finely probabilities are told apart while learning weights


class Block(NamedTuple):
    name: str
    deleted: bool
    doc_ids: pa.Array
    learned: np.ndarray       # for each text, whether it is part of the counts
    vocabulary: np.ndarray    # sorted hashes of the block's words
    codes: np.ndarray         # its words in order, each text closed by END, as places in vocabulary

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the distinct word pairs, and which of them ends at each word."""
        size = len(self.vocabulary)
        codes = self.codes.astype(np.int64)
        distinct, place = np.unique(np.roll(codes, 1) * size + codes, return_inverse=True)
        return mix(self.vocabulary[distinct // size] * np.uint64(3) + self.vocabulary[distinct % size]), place


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    made = 0
    for batch in batches:
        for part, group in text_groups(batch, BLOCK_BYTES):
            fold = part.column("fold").to_numpy()
            for deleted in (False, True):
                rows = np.flatnonzero((fold == 2) == deleted)
                if not len(rows):
                    continue
                hashes, bounds = words_by_text([group[i] for i in rows])
                words = np.insert(hashes, bounds[1:], END)
                vocabulary, codes = np.unique(words, return_inverse=True)
                made += 1
                yield Block(f"{TaskContext.get().partitionId()}-{made}-{words.sum():x}", deleted,
                            part.column("doc_id").take(pa.array(rows)), fold[rows] > 0,
                            vocabulary, codes.astype(np.int32))


def _by_range(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts n-grams range after range, and where each range begins."""
    owner = hashes % np.uint64(ranges)
    order = np.argsort(owner, kind="stable")
    return order, np.searchsorted(owner[order], np.arange(ranges + 1, dtype=np.uint64))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _questions(ranges: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            ends = np.flatnonzero(block.codes == block.codes[-1]) + 1
            seen = np.repeat(block.learned, np.diff(ends, prepend=0))
            pairs, place = block.pairs()
            for order_n, hashes, at in ((1, block.vocabulary, block.codes), (2, pairs, place)):
                counts = np.bincount(at[seen], minlength=len(hashes)).astype(np.int32)
                order, bounds = _by_range(hashes, ranges)
                yield pa.RecordBatch.from_pydict({
                    "n": pa.array(np.full(ranges, order_n), pa.int32()), "range": pa.array(np.arange(ranges), pa.int32()),
                    "block": pa.array([block.name] * ranges), "deleted": pa.array([block.deleted] * ranges),
                    "ngrams": _lists(hashes[order].view(np.int64), bounds), "seen": _lists(counts[order], bounds)})
    return ask


QUESTION = "n int, range int, block string, deleted boolean, ngrams array<long>, seen array<int>"
ANSWER = ("n int, range int, block string, deleted boolean, total array<long>, without_deleted array<long>, "
          "distinct long, tokens long, deleted_tokens long")


def _answer(questions: pa.Table) -> pa.Table:
    """Counts over all blocks for one range of n-grams, in the order of each question."""
    lengths = pc.list_value_length(questions["ngrams"]).to_numpy()
    distinct, place = np.unique(_flat(questions["ngrams"]), return_inverse=True)
    seen = _flat(questions["seen"])
    deleted = np.repeat(questions["deleted"].to_numpy(), lengths)
    total = np.bincount(place, weights=seen, minlength=len(distinct)).astype(np.int64)
    missing = np.bincount(place, weights=seen * deleted, minlength=len(distinct)).astype(np.int64)
    bounds = lambda sizes: np.concatenate(([0], np.cumsum(sizes)))
    once = np.arange(len(lengths)) == 0     # sums of the range go with its first answer
    return pa.table({
        "n": questions["n"], "range": questions["range"], "block": questions["block"],
        "deleted": questions["deleted"], "total": _lists(total[place], bounds(lengths)),
        # Only deleted blocks are scored without themselves.
        "without_deleted": _lists((total - missing)[place[deleted]], bounds(lengths * questions["deleted"].to_numpy())),
        "distinct": once * np.count_nonzero(total), "tokens": once * total.sum(),
        "deleted_tokens": once * missing.sum()})


def _payload(only_deleted: bool) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches):
            if b.deleted or not only_deleted:
                yield pa.RecordBatch.from_pydict({
                    "block": [b.name], "doc_ids": _lists(b.doc_ids, np.array([0, len(b.doc_ids)])),
                    "vocabulary": _lists(b.vocabulary.view(np.int64), np.array([0, len(b.vocabulary)])),
                    "codes": _lists(b.codes, np.array([0, len(b.codes)]))})
    return pack


PAYLOAD = "block string, doc_ids array<long>, vocabulary array<long>, codes array<int>"


class Counts(NamedTuple):
    """For every word of a block: how often its context, itself and the pair were counted."""
    doc_ids: pa.Array
    ends: np.ndarray
    context: np.ndarray
    word: np.ndarray
    pair: np.ndarray


def _counts(payload: pa.Table, answers: pa.Table, ranges: int, column: str) -> Counts:
    if payload.num_rows != 1 or answers.num_rows != 2 * ranges:
        raise RuntimeError("the documents came in another order than when their words were counted")
    block = Block("", False, pc.list_flatten(payload["doc_ids"]), np.empty(0), _flat(payload["vocabulary"]).view(np.uint64),
                  _flat(payload["codes"]))
    pairs, place = block.pairs()
    found = []
    for n, hashes in ((1, block.vocabulary), (2, pairs)):
        mine = answers.filter(pc.equal(answers["n"], n)).sort_by("range")
        counts = np.empty(len(hashes), np.int64)
        counts[_by_range(hashes, ranges)[0]] = _flat(mine[column])
        found.append(counts)
    word = found[0][block.codes]
    return Counts(block.doc_ids, np.flatnonzero(block.codes == block.codes[-1]) + 1,
                  np.concatenate((word[-1:], word[:-1])), word, found[1][place])


class Model(NamedTuple):
    tokens: int
    distinct: int
    weights: np.ndarray     # context bucket x (pair, word, equal share)

    def estimates(self, c: Counts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The context's bucket, and the pair's and the word's share times the number of words.

        Bucket 0 is for contexts never counted; each further one doubles the count.
        """
        bucket = np.frexp(c.context.astype(float))[1]
        scale = self.distinct + 1
        return bucket, scale * c.pair / np.maximum(c.context, 1), scale * c.word / max(self.tokens, 1)

    def log_probability(self, c: Counts) -> np.ndarray:
        bucket, pair, word = self.estimates(c)
        w = self.weights[np.minimum(bucket, len(self.weights) - 1)]
        return np.log10(w[:, 0] * pair + w[:, 1] * word + w[:, 2]) - math.log10(self.distinct + 1)


BUCKETS = 64


def learn_weights(cells: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of the three estimates for each bucket, by expectation-maximisation.

    ``cells`` has rows of bucket, pair estimate, word estimate and number of words.
    Buckets lean on the weights of all together, which count as ten words. In each, the
    probabilities of all words after a context sum to 1.
    """
    shares = np.column_stack([cells[:, 1], cells[:, 2], np.ones(len(cells))])
    n, bucket = cells[:, 3:4], cells[:, 0].astype(int)
    overall = np.full(3, 1 / 3)
    for _ in range(rounds if len(cells) else 0):
        part = shares * overall
        overall = (n * part / part.sum(axis=1, keepdims=True)).sum(axis=0) + 0.1
        overall /= overall.sum()
    weights = np.tile(overall, (BUCKETS, 1))
    for _ in range(rounds if len(cells) else 0):
        part = shares * weights[bucket]
        part *= n / part.sum(axis=1, keepdims=True)
        weights = 10 * overall + np.column_stack([np.bincount(bucket, p, BUCKETS) for p in part.T])
        weights /= weights.sum(axis=1, keepdims=True)
    weights[0, 0] = 0     # a context never counted has no pairs, so the other two share its weight
    weights[0] /= weights[0].sum()
    return weights


def score_texts(documents: DataFrame) -> DataFrame:
    """The log10 probability of every text under a model of the learned ones.

    ``documents`` has ``doc_id``, ``text`` and ``learn`` (whether the text is part of the
    counts). Words are split at spaces, A-Z in lower case; each text ends with an
    end token, so a null or empty text is that token alone. Returns one row per
    input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens the counts hold),
    ``train_tokens``, ``base_score`` (word shares with 1 added to each count) and ``score``.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
        F.when(~F.coalesce("learn", F.lit(False)), 0).when(F.pmod(F.xxhash64("doc_id"), F.lit(DELETED)) == 0, 2)
        .otherwise(1).alias("fold"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = math.ceil((size + 1) / RANGE_BYTES)
    answers = stage(texts.mapInArrow(_questions(ranges), QUESTION)
                    .groupBy("n", "range").applyInArrow(_answer, ANSWER), "ngram_counts")
    sums = answers.filter("n = 1").agg(F.sum("distinct"), F.sum("tokens"), F.sum("deleted_tokens")).first()
    distinct, tokens, deleted = (x or 0 for x in sums)

    def with_counts(column: str, only_deleted: bool, use: Callable[[Counts], pa.Table], schema: str) -> DataFrame:
        counts = (answers.filter("deleted") if only_deleted else answers).select("block", "n", "range", column)
        blocks = texts.mapInArrow(_payload(only_deleted), PAYLOAD)
        return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
            lambda block, answer: use(_counts(block, answer, ranges, column)), schema)

    def cells(c: Counts) -> pa.Table:
        bucket, pair, word = Model(tokens - deleted, distinct, np.empty(0)).estimates(c)
        step = lambda x: np.where(x > 0, np.round(np.log2(np.maximum(x, 1e-30)) * STEPS_PER_OCTAVE), -1000)
        kinds, n = np.unique(np.column_stack([bucket, step(pair), step(word)]).astype(np.int64), axis=0, return_counts=True)
        return pa.table({"bucket": kinds[:, 0], "pair": kinds[:, 1], "word": kinds[:, 2], "n": n})

    found = (with_counts("without_deleted", True, cells, "bucket long, pair long, word long, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n")).collect())
    grid = np.array(sorted(map(tuple, found)), float).reshape(-1, 4)
    grid[:, 1:3] = np.where(grid[:, 1:3] > -1000, 2 ** (grid[:, 1:3] / STEPS_PER_OCTAVE), 0)
    model = Model(tokens, distinct, learn_weights(grid))

    def score(c: Counts) -> pa.Table:
        starts = np.concatenate(([0], c.ends[:-1]))
        base = np.log10(c.word + 1) - math.log10(tokens + distinct + 1)
        return pa.table({
            "doc_id": c.doc_ids, "n_tokens": c.ends - starts, "n_known": np.add.reduceat((c.word > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(starts), tokens), "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(model.log_probability(c), starts)})

    return with_counts("total", False, score, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                                              "base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores of all documents, learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    documents = read(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    return score_texts(documents).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                         "train_tokens", "base_score", "score")
