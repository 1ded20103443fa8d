"""Mix sources to target weights along a curriculum.

Every source has a rate that changes linearly over the training run. Its
documents, in a fixed pseudo-random order, consume the source's demand word by
word; inverting the integrated rate gives each document its moment in the run,
and sorting by that moment gives the training order. A source whose target
exceeds its size is read again from its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyweave.llm.prefix import total_before
from keyweave.llm.text import keep, read, word_count

WEIGHTS = (3.0, 1.0, 2.0)
# How much a source's rate rises (or falls) over the run, relative to its mean.
TRENDS = (-0.5, 0.0, 0.5)


def _repeating(values: tuple[float, ...], place: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (place % len(values) + 1).cast("int"))


def source_targets(sized: DataFrame, share: float = 1.5, most_repeats: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS,
                   trends: tuple[float, ...] = TRENDS) -> DataFrame:
    """One row per ``source`` with ``source_size``, ``target`` and ``trend``.

    Sources in code-point order, null last, take ``weights`` and ``trends`` in
    turn. Together they get ``share`` times the size of all documents, each at
    most ``most_repeats`` times its own size; what is above that limit goes to
    the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_place", F.row_number().over(by_name) - 1)
               .withColumns({"_weight": _repeating(weights, F.col("_place")),
                             "trend": _repeating(trends, F.col("_place")),
                             "_limit": F.col("source_size") * F.lit(most_repeats)}))
    # Words per unit of weight once the sources that fill up first are at their
    # limits. It rises while they fill and falls after, so the greatest is right.
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), "_place")
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    level = left / F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("_level", level)
            .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("_weight")))
            .select("source", "source_size", "target", "trend"))


def moment(consumed: Column, target: Column, trend: Column) -> Column:
    """When in the run, from 0 to 1, a source has delivered ``consumed`` words.

    The rate is ``target * (1 + trend * (2 t - 1))``, so its integral is a
    quadratic in ``t``, solved here in a form that also holds for trend 0.
    """
    part = F.least(consumed / target, F.lit(1.0))
    start = 1 - trend
    return 2 * part / (start + F.sqrt(start * start + 4 * trend * part))


def plan_mix(sized: DataFrame, passes: int = 2, **settings) -> DataFrame:
    """Plan the mix of rows with ``doc_id``, ``source`` and ``size`` (words).

    Adds ``source_size``, ``target``, ``taken`` (words taken, repeats counted) and
    ``positions`` (one moment for each time the document is read). A document is
    read whole or not at all in each pass: it is in if its middle word lies
    before the source's target.
    """
    sized = keep(sized)
    targets = source_targets(sized, most_repeats=float(passes), **settings)
    placed = (total_before(sized, "source", "size", ["doc_id", "size"], "_start")
              .withColumn("_source", F.struct("source"))
              .join(targets.withColumn("_source", F.struct("source")).drop("source"), "_source"))
    starts = F.filter(
        F.array(*[F.col("_start") + F.col("source_size") * n for n in range(passes)]),
        lambda x: x + F.col("size") / 2 < F.col("target"))
    return (placed.withColumn("_starts", starts)
            .withColumns({
                "taken": (F.size("_starts") * F.col("size")).cast("long"),
                "positions": F.transform("_starts", lambda x: moment(x, F.col("target"), F.col("trend")))})
            .drop("_source", "_start", "_starts", "trend"))


def sort_by_moment(rows: DataFrame, moment: str, *ties: str) -> DataFrame:
    """``rows`` range-sorted over all tasks by ``moment``, then by ``ties``. Rows without one come last."""
    order = [F.asc_nulls_last(c) for c in (moment, *ties)]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def in_training_order(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents as the mix reads them: repeated, left out, and range-sorted by
    moment. Rows that share a ``doc_id`` share the plan of that id."""
    moments = (plan.groupBy("doc_id").agg(F.max("positions").alias("_positions"))
               .filter(F.size("_positions") > 0))
    repeated = (documents.join(moments, documents["doc_id"].eqNullSafe(moments["doc_id"]))
                .select(*[documents[c] for c in documents.columns], F.explode("_positions").alias("_moment")))
    return sort_by_moment(repeated, "_moment").drop("_moment")


def sizes(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents, in training order: what it takes of each, and when.

    Documents come in the order in which they are first read; those left out come last.
    """
    plan = plan_mix(sizes(read(spark, data_dir, "documents"))).withColumn("_first", F.array_min("positions"))
    return sort_by_moment(plan, "_first", "doc_id").select("doc_id", "size", "source_size", "target", "taken", "positions")
