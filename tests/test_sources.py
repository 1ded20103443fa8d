"""The ordered feed source: batch reads, stream reads and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyweave.sources import ordered_feed
from keyweave.sources.tables import TEXT_LINES
from keyweave.streaming.jobs import read_batches, run_to_end, write_batch

T0 = dt.datetime(2026, 6, 1)


def _lines(spark, ids):
    # Made-up text lines; values include an empty string, a carriage return
    # and non-ASCII text, which must pass through unchanged.
    values = ["alpha", "", "beta\r", "ß и 字", "  padded  "]
    rows = [(i, T0 + dt.timedelta(seconds=i), f"c{i % 3}", values[i % len(values)]) for i in ids]
    return spark.createDataFrame(rows, TEXT_LINES)


def test_feed_restart_neither_repeats_nor_skips(spark, tmp_path):
    ordered_feed.register(spark)
    folder, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _lines(spark, range(1, 101)).repartition(3).write.mode("append").parquet(folder)

    def run():
        stream = (spark.readStream.format(ordered_feed.FORMAT).schema(TEXT_LINES)
                  .option("path", folder).option("order", "line_id").load())
        q = (stream.writeStream.foreachBatch(lambda b, i: write_batch(b, out, i))
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        run_to_end(q)

    run()
    _lines(spark, range(101, 161)).write.mode("append").parquet(folder)
    run()
    run()
    got = read_batches(spark, out, TEXT_LINES)
    ids = sorted(r.line_id for r in got.select("line_id").collect())
    assert ids == list(range(1, 161))
    expect = {r.line_id: r.value for r in _lines(spark, range(1, 161)).collect()}
    assert {r.line_id: r.value for r in got.collect()} == expect


def test_feed_batch_read_is_ordered_within_partitions(spark, tmp_path):
    ordered_feed.register(spark)
    folder = str(tmp_path / "feed")
    _lines(spark, range(1, 201)).orderBy(F.rand(1)).coalesce(2).write.parquet(folder)
    df = (spark.read.format(ordered_feed.FORMAT).schema(TEXT_LINES)
          .option("path", folder).option("order", "line_id").load())
    per_part = df.withColumn("p", F.spark_partition_id()).groupBy("p").agg(
        F.collect_list("line_id").alias("ids")).collect()
    for row in per_part:
        assert list(row.ids) == sorted(row.ids)
    assert sorted(r.line_id for r in df.collect()) == list(range(1, 201))
