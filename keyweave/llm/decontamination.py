"""Find passages of benchmark texts in documents by spaced-seed hashing.

A seed is a mask over ``SPAN`` consecutive words: the words under ``x`` are
hashed, the others ignored. Every word lies under a gap of one of the masks, so a
window with one replaced word still meets its original under that mask. Windows
are taken at every word of the benchmark and of the documents: a copy with several
replaced words may hold a single window that meets its original.
Words around each hit are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.text import bind, broadcast_if_small, read, terms

MASKS = (".xx.xx.x", "x.xx.xx.", "xx.xx.xx")
SPAN = len(MASKS[0])
# Tables up to this many rows are broadcast: about 40 MB of hashes and ids.
BROADCAST_ROWS = 1_000_000


def _seeds(words: Column) -> Column:
    """An array of windows: the place of the first word, and the words."""
    return bind(words, lambda w: F.when(F.size(w) >= SPAN, F.transform(
        F.sequence(F.lit(0), F.size(w) - SPAN),
        lambda at: F.struct(at.alias("at"), F.slice(w, at + 1, SPAN).alias("words")))))


def _hashed(texts: DataFrame, key: str, place: str) -> DataFrame:
    """Rows of ``key``, ``place`` and ``hash``, one for each window and mask."""
    window = F.col("window.words")
    hashes = F.array(*[F.xxhash64(F.lit(n), *[window[i] for i, c in enumerate(mask) if c == "x"])
                       for n, mask in enumerate(MASKS)])
    return (texts.select(key, F.explode(_seeds(terms(F.col("text")))).alias("window"))
            .select(key, F.col("window.at").alias(place), F.explode(hashes).alias("hash")))


def _longest_match(same: Column) -> Column:
    """Matching words in the best stretch of word comparisons.

    A stretch grows by matches and ends where more than a quarter of its words
    were replaced: each match earns 1, each other word costs 3.
    """
    def step(run: Column, hit: Column) -> Column:
        score = run["score"] + F.when(hit, 1).otherwise(-3)
        words = F.when(score > 0, run["words"] + hit.cast("int")).otherwise(0)
        return F.struct(F.greatest(score, F.lit(0)).alias("score"), words.alias("words"),
                        F.greatest(run["best"], words).alias("best"))

    start = F.struct(F.lit(0).alias("score"), F.lit(0).alias("words"), F.lit(0).alias("best"))
    return F.aggregate(same, start, step, lambda run: run["best"])


def leaked_passages(documents: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Documents that repeat a benchmark text: ``doc_id``, ``item_id``, ``matched_words``,
    ``item_words`` and ``first_word`` (where the text begins, or would begin).

    A pair is returned if ``min_words`` words match in order, or three quarters of
    a shorter text; at most a quarter of the words of the stretch may be replaced.
    Case and punctuation don't count. Texts under ``SPAN`` words are too short to
    tell copying from chance and match nothing, nor do null ones. ``doc_id`` and
    ``item_id`` name texts; rows without one are skipped.
    """
    documents = documents.select("doc_id", "text").filter("doc_id is not null")
    items = benchmark.select("item_id", "text").filter("item_id is not null")
    seeds = broadcast_if_small(_hashed(items, "item_id", "item_at").distinct(), BROADCAST_ROWS)
    hits = (_hashed(documents, "doc_id", "doc_at").join(seeds, "hash")
            .select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("first_word"))
            .distinct())
    hits = hits.join(items.select("item_id", terms(F.col("text")).alias("item")), "item_id")
    same = bind(terms(F.col("text")), lambda words: F.transform(
        "item", lambda word, i: F.coalesce(F.get(words, F.col("first_word") + i) == word, F.lit(False))))
    needed = F.least(F.lit(min_words), F.ceil(F.size("item") * 0.75))
    return (documents.join(hits, "doc_id")
            .select("doc_id", "item_id", "first_word", F.size("item").alias("item_words"),
                    _longest_match(same).alias("matched_words"), needed.alias("needed"))
            .filter("matched_words >= needed")
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("matched_words", "item_words", "first_word")).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a text of the benchmark table, with that text."""
    return leaked_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
