"""Prepare a document corpus for training: five stages, one after the other.

Each stage takes the documents that the one before it wrote and returns those that
go on, with the same columns; the last adds the shard of each. ``run`` writes every
stage as Parquet in the cluster's shared folder, so a lost executor costs no more
than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.decontamination import BROADCAST_ROWS, leaked_passages
from keyweave.llm.language import UNKNOWN, identify_languages, learn_languages
from keyweave.llm.mixing import in_training_order, plan_mix, sizes
from keyweave.llm.near_duplicates import near_duplicates
from keyweave.llm.sharding import shard_of, uniform_tree
from keyweave.llm.text import broadcast_if_small, keep, read
from keyweave.session import new_run_dir

SHARDS = 16


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``, which are worked out once."""
    dropped = keep(ids.select("doc_id").distinct())
    return docs.join(broadcast_if_small(dropped, BROADCAST_ROWS), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language: null texts and texts without a letter."""
    model = learn_languages(docs)
    if not model.languages:     # no document is labelled, so none can be told from the others
        return docs.filter(F.col("text").rlike("\\p{L}"))
    found = identify_languages(docs, model)
    return _without(docs, found.filter(F.col("lang_pred") == UNKNOWN))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that share a ``doc_id`` one stays.
    """
    kept = _without(docs, near_duplicates(docs).filter("doc_id != component_id"))
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return _without(kept, repeated).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a text of the benchmark."""
    return _without(docs, leaked_passages(docs, read(spark, sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target weights, in training order; some documents repeat."""
    return in_training_order(docs, plan_mix(sizes(docs)))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` that each document belongs to."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), uniform_tree(SHARDS)))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
