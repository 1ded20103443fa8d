"""Detectors over keyed readings: overheating streaks, bursts and departures.

Every detector is relational: streak positions come from prefix scans, bursts
from halo range windows, throttling from a grouped ``min``. None collects a
key's rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyweave.operators.ranges import HALO_CHUNK, MICROS, home_rows, range_aggregate, with_halo
from keyweave.operators.scan import Agg, keyed_scan, run_positions

MICROS_PER_SECOND = 1_000_000


def streak_alerts(
    readings: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    breach: Column,
    n: int = 5,
) -> DataFrame:
    """Rows where a per-key counter reaches ``n``.

    The counter rises on a breach, returns to 0 on any other row, and returns
    to 0 after reaching ``n``. Within a run of consecutive breaches it therefore
    fires at the n-th, 2n-th, ... breach of the run, so the alert rows are the
    breaches whose position in their run is a multiple of ``n``: one pass of
    :func:`run_positions`.
    """
    pos = run_positions(readings, keys, order, chunk, breach, "_pos")
    return pos.where((F.col("_pos") > 0) & (F.col("_pos") % n == 0)).drop("_pos")


def breach_runs(
    readings: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    breach: Column,
) -> DataFrame:
    """Breach rows tagged with ``_run``: the order value of the key's last
    non-breach before them, which is shared by exactly one maximal run."""
    tagged = readings.withColumn("_breach", F.coalesce(breach, F.lit(False)))
    first = order[0]
    scanned = keyed_scan(tagged, keys, order, chunk,
                         [Agg("_run", "max", F.when(~F.col("_breach"), F.col(first)))],
                         inclusive=False)
    return scanned.where("_breach").drop("_breach", "_chunk")


def first_per_window(
    rows: DataFrame,
    keys: Sequence[str],
    ts: str,
    width_us: int,
    pick: Sequence[str],
) -> DataFrame:
    """Per key and epoch-aligned window of ``width_us``: the row that comes
    first by ``pick`` (for example read time, then line number)."""
    m = F.unix_micros(F.col(ts))
    start = F.timestamp_micros(m - F.pmod(m, F.lit(width_us)))
    others = [c for c in rows.columns if c not in pick and c not in keys]
    first = F.min(F.struct(*[F.col(c) for c in pick], *[F.col(c) for c in others]))
    return (rows.withColumn("window_start", start)
                .groupBy(*keys, "window_start").agg(first.alias("_f"))
                .select(*keys, "window_start", "_f.*"))


def burst_counts(
    rows: DataFrame,
    keys: Sequence[str],
    ts: str,
    span_us: int,
    out: str,
) -> DataFrame:
    """Each row with ``out`` = rows of the same key with time in (t - span, t]."""
    return range_aggregate(rows, keys, ts, span_us, lambda w: [F.count(F.lit(1)).over(w).alias(out)])


def departures(
    frames: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    span_us: int = 10 * MICROS_PER_SECOND,
    threshold: int = 5,
) -> DataFrame:
    """Departures: frame times t where the sum of ``value`` over (t - span, t]
    exceeds ``threshold``, unless the previous frame is less than a span
    earlier and its own sum exceeded the threshold too (one per burst).

    Adds ``people`` = the sum at t. The previous frame's sum needs rows up to
    two spans back, so the halo is two spans.
    """
    h = with_halo(frames, ts, 2 * span_us)
    w = Window.partitionBy(*keys, HALO_CHUNK).orderBy(MICROS)
    summed = h.withColumn("people", F.sum(F.col(value).cast("bigint"))
                          .over(w.rangeBetween(-(span_us - 1), 0)))
    prev = summed.select("*", F.lag(F.struct(F.col(MICROS).alias("m"), F.col("people").alias("p")))
                         .over(w).alias("_prev"))
    continuing = (F.col("_prev").isNotNull()
                  & (F.col(MICROS) - F.col("_prev.m") < span_us)
                  & (F.col("_prev.p") > threshold))
    return home_rows(prev.where((F.col("people") > threshold) & ~continuing)).drop("_prev")
