"""Running totals over groups of any size, in many tasks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 50_000


def total_before(df: DataFrame, group: str, value: str, order: list[str], out: str,
                 rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group`` that
    come earlier in a fixed pseudo-random order.

    The order is that of a hash of the ``order`` columns, ties broken by the
    columns themselves, so it repeats between runs. Each group is cut into hash
    ranges of about ``rows_per_chunk`` rows; rows are summed within a range, and
    ranges through a small table of their totals. No task holds a whole group.
    Null groups form one group.
    """
    chunks = max(1, math.ceil(df.count() / rows_per_chunk))
    hashed = df.withColumns({
        "_order": F.xxhash64(F.lit("order"), *order),
        "_group": F.xxhash64(group, F.col(group).isNull()),
    }).withColumn("_chunk", _range_of("_order", chunks))
    totals = (hashed.groupBy("_group", "_chunk").agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.coalesce(F.sum("_sum").over(
                  Window.partitionBy("_group").orderBy("_chunk")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_sum"))
    earlier = (Window.partitionBy("_group", "_chunk").orderBy("_order", *order)
               .rowsBetween(Window.unboundedPreceding, -1))
    return (hashed.withColumn("_inside", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
            .join(totals, ["_group", "_chunk"])
            .withColumn(out, F.col("_before") + F.col("_inside"))
            .drop("_group", "_chunk", "_order", "_before", "_inside"))


def _range_of(hashed: str, ranges: int) -> Column:
    """Which of ``ranges`` equal parts of the 64-bit range a hash lies in."""
    return F.floor((F.shiftright(hashed, 32) + F.lit(1 << 31)) * ranges / F.lit(1 << 32))
