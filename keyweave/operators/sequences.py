"""Per-key sequence operators: running totals, previous values, sessions,
gaps and timeouts. All are prefix scans from :mod:`keyweave.operators.scan`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyweave.operators.scan import Agg, gap_segments, keyed_scan


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                   value: str, count_col: str = "n", total_col: str = "total") -> DataFrame:
    """Running count and sum of ``value`` per key, the current row included."""
    return keyed_scan(df, keys, order, chunk, [
        Agg(count_col, "count", F.lit(1).cast("bigint")),
        Agg(total_col, "sum", F.col(value).cast("bigint")),
    ]).drop("_chunk")


def running_count(df: DataFrame, order: str, chunk: Column, out: str) -> DataFrame:
    """Global running count in ``order`` (1 to the row count)."""
    return keyed_scan(df, [], [order], chunk, [Agg(out, "count", F.lit(1).cast("bigint"))]).drop("_chunk")


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                   value: str, out: str) -> DataFrame:
    """The key's previous row's ``value`` in ``order`` (null for the first row)."""
    last = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    return (keyed_scan(df, keys, order, chunk, [Agg("_prev_row", "max", last)], inclusive=False)
            .withColumn(out, F.col("_prev_row._v")).drop("_prev_row", "_chunk"))


def next_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
               value: str, out: str) -> DataFrame:
    """The key's next row's ``value`` in ``order`` (null for the last row)."""
    nxt = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    return (keyed_scan(df, keys, order, chunk, [Agg("_next_row", "min", nxt)],
                       inclusive=False, reverse=True)
            .withColumn(out, F.col("_next_row._v")).drop("_next_row", "_chunk"))


def sessions(df: DataFrame, keys: Sequence[str], ts: str, chunk: Column, gap_us: int,
             out: str = "session_start") -> DataFrame:
    """Tag each row with the time of its session's first row; a session breaks
    where consecutive rows are more than ``gap_us`` apart. ``ts`` must be
    unique within a key. One pass of :func:`gap_segments`."""
    return gap_segments(df, keys, [ts], chunk, ts, gap_us).withColumnRenamed("segment_start", out)


def expiring_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                    ts: str, value: str, gap_us: int) -> DataFrame:
    """Running count and sum per key that restart after an idle gap: adds
    segment_start, n and total in one pass of :func:`gap_segments`."""
    return gap_segments(df, keys, order, chunk, ts, gap_us, value)
