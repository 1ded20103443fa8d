"""Time-window aggregates on event time.

Windows are ``[start, start + size)`` aligned to the UTC epoch. Tumbling
windows are plain grouped aggregations, which Spark splits into partial and
final aggregation. Sliding windows are pre-aggregated per slide first so each
row is aggregated once rather than copied into every window it belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyweave.operators.sequences import next_value
from keyweave.operators.scan import millis_chunk


def window_start(ts: Column, size_us: int) -> Column:
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(size_us)))


def shift(ts: Column, micros: int | Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def tumbling(df: DataFrame, keys: Sequence[str], ts: str, size_us: int,
             aggs: Sequence[Column], with_end: bool = True) -> DataFrame:
    """Aggregates per key and tumbling window; adds window_start (and
    window_end)."""
    out = (df.withColumn("window_start", window_start(F.col(ts), size_us))
             .groupBy(*keys, "window_start").agg(*aggs))
    if with_end:
        out = out.withColumn("window_end", shift(F.col("window_start"), size_us))
    return out


def sliding_sums(df: DataFrame, keys: Sequence[str], ts: str, size_us: int, slide_us: int,
                 sums: dict[str, Column]) -> DataFrame:
    """Sums per key over windows of ``size_us`` starting every ``slide_us``.

    Rows are first summed per slide bucket; each bucket is then added to the
    ``size / slide`` windows that cover it. The expansion applies to buckets,
    not rows. Output: keys, window_start, window_end and one column per sum.
    """
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    per = size_us // slide_us
    m = F.unix_micros(F.col(ts))
    buckets = (df.withColumn("_b", m - F.pmod(m, F.lit(slide_us)))
                 .groupBy(*keys, "_b").agg(*[e.alias(n) for n, e in sums.items()]))
    starts = F.sequence(F.col("_b") - (per - 1) * slide_us, F.col("_b"), F.lit(slide_us))
    expanded = buckets.withColumn("_w", F.explode(starts))
    return (expanded.groupBy(*keys, "_w")
                    .agg(*[F.sum(n).alias(n) for n in sums])
                    .select(*keys, F.timestamp_micros("_w").alias("window_start"),
                            F.timestamp_micros(F.col("_w") + size_us).alias("window_end"), *sums))


def fill_empty_windows(frames: DataFrame, keys: Sequence[str], ts: str, size_us: int,
                       idle_us: int, sums: dict[str, Column]) -> DataFrame:
    """Per-key tumbling window aggregates plus zero rows for the empty windows
    between two consecutive rows at most ``idle_us`` apart.

    The next row of each key comes from a reverse prefix scan; the empty
    windows of a gap are generated from that pair, at most ``idle / size`` per
    row. Output: keys, window_start and one column per sum (0 for empty ones).
    """
    counts = tumbling(frames, keys, ts, size_us, [e.alias(n) for n, e in sums.items()], with_end=False)
    nxt = next_value(frames.select(*keys, ts), keys, [ts], millis_chunk(F.col(ts)), ts, "_next")
    m, mn = F.unix_micros(F.col(ts)), F.unix_micros(F.col("_next"))
    w_this = m - F.pmod(m, F.lit(size_us))
    w_next = mn - F.pmod(mn, F.lit(size_us))
    gaps = (nxt.where(F.col("_next").isNotNull() & (mn - m <= idle_us)
                      & (w_next - w_this > size_us))
               .select(*keys, F.explode(F.sequence(w_this + size_us, w_next - size_us,
                                                   F.lit(size_us))).alias("_w")))
    empty = gaps.select(*keys, F.timestamp_micros("_w").alias("window_start"),
                        *[F.lit(0).cast("bigint").alias(n) for n in sums])
    return counts.select(*keys, "window_start", *[F.col(n).cast("bigint").alias(n) for n in sums]) \
                 .unionByName(empty)


def periodic_status(frames: DataFrame, keys: Sequence[str], ts: str, value: str,
                    period_us: int, idle_us: int) -> DataFrame:
    """A status row per key at every tick (multiple of ``period_us``) that has
    a row in ``(tick - idle, tick]``: the latest ``value`` at or before the
    tick and the rows in ``(tick - period, tick]``.

    Rows are summarised per period bucket (the tick closing it); each bucket
    serves the ``idle / period`` ticks that can see it. No per-key scan.
    """
    if idle_us % period_us:
        raise ValueError("idle limit must be a multiple of the period")
    m = F.unix_micros(F.col(ts))
    # The tick t with m in (t - period, t].
    tick = m + F.pmod(-m, F.lit(period_us))
    buckets = (frames.withColumn("_t", tick).groupBy(*keys, "_t").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col(value), F.col(ts)).alias("_last")))
    reach = idle_us // period_us
    expanded = buckets.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(reach - 1))))
    expanded = expanded.withColumn("_tick", F.col("_t") + F.col("_k") * period_us)
    return (expanded.groupBy(*keys, "_tick").agg(
                F.max_by("_last", "_t").alias("last_" + value),
                F.sum(F.when(F.col("_k") == 0, F.col("_n")).otherwise(0)).alias("frames_last_period"))
            .select(*keys, F.timestamp_micros("_tick").alias("tick"),
                    F.col("last_" + value).cast("int").alias("last_" + value),
                    F.col("frames_last_period").cast("bigint")))


def top_k(df: DataFrame, group: Sequence[str], item: str, score: str, k: int,
          buckets: int = 64) -> DataFrame:
    """Top ``k`` items per group by ``score`` descending, ties by ``item``
    ascending, with ``rank`` 1..k. Exact.

    First each group is split into ``buckets`` disjoint slices by a hash of
    the item and the top k of every slice is kept; the true top k lies in the
    union of those, so the final ranking per group sees at most
    ``buckets * k`` rows instead of every item of the group.
    """
    order = [F.col(score).desc(), F.col(item).asc()]
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(item)), F.lit(buckets)))
    w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
    pre = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (pre.withColumn("rank", F.row_number().over(w2).cast("int"))
               .where(F.col("rank") <= k).drop("_slice", "_r"))
