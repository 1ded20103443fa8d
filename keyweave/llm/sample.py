"""Bounded samples of labelled rows for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def per_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """Up to ``most`` rows of each label, those with the smallest hashes of ``key``; the same on every run.

    Labels are counted first. A frequent label's rows are then cut at a hash that leaves about
    twice as many as needed, so that ranking sees few rows however large the table is.
    """
    place = F.xxhash64(F.lit("sample"), key)
    # A sample of every label fits on the driver, so their counts do too.
    counts = F.broadcast(rows.groupBy(label).agg(F.count(F.lit(1)).alias("_rows")))
    share = place.cast("double") / 2.0**64 + 0.5
    chosen = Window.partitionBy(label).orderBy(place, key)
    return (rows.join(counts, label).filter(share * F.col("_rows") < 2 * most + 100)
            .withColumn("_rank", F.row_number().over(chosen)).filter(F.col("_rank") <= most).drop("_rank", "_rows"))
