"""Batch queries over the free-text feed.

Tokens are cut at runs of space, tab, line feed, vertical tab, form feed and
carriage return; case, punctuation and every other character stay inside.
``received_at`` stands in for processing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.functions.text import explode_tokens, raw_pieces, tokens
from keyweave.functions.timecols import hour_start, utc_date, utc_text
from keyweave.operators.scan import LINE_CHUNK, number_chunk
from keyweave.operators.sequences import running_count
from keyweave.operators.windows import top_k, tumbling
from keyweave.sources.tables import read_table

SECOND = 1_000_000
TIMER_LABEL = "timer fired"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence: line_id, position (1-based), token."""
    t = text_lines(spark, data_dir).select("line_id", "value")
    return explode_tokens(t).select("line_id", "position", "token")


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, 1) records: line_id, position, key, count."""
    return token_rows(spark, data_dir).select(
        "line_id", "position", F.col("token").alias("key"), F.lit(1).alias("count"))


def keyed_pass_through(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """(word, 1) records hash-partitioned by word, each tagged with the
    partition that handled it. All records of a word share one partition."""
    pairs = token_rows(spark, data_dir).select(
        "line_id", "position", F.col("token").alias("word"), F.lit(1).alias("count"))
    by_word = pairs.repartition(partitions, "word") if partitions else pairs.repartition("word")
    return by_word.withColumn("part", F.spark_partition_id())


def word_timers(spark: SparkSession, data_dir: str, delay_s: int = 5) -> DataFrame:
    """Each token, plus its own timer marker ``delay_s`` after arrival."""
    t = text_lines(spark, data_dir).select("line_id", "received_at", "value")
    toks = explode_tokens(t)
    at = F.timestamp_micros(F.unix_micros("received_at") + delay_s * SECOND)
    pair = F.array(
        F.struct(F.lit("token").alias("kind"), F.col("token").alias("word"),
                 F.col("received_at").alias("at")),
        F.struct(F.lit("timer").alias("kind"), F.lit(TIMER_LABEL).alias("word"), at.alias("at")))
    return (toks.select("line_id", "position", F.explode(pair).alias("_e"))
                .select("line_id", "position", "_e.kind", "_e.word", "_e.at",
                        F.lit(1).alias("count")))


def windowed_counts(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """Word counts per tumbling window of arrival time."""
    t = text_lines(spark, data_dir).select("received_at", F.explode(tokens(F.col("value"))).alias("word"))
    return tumbling(t, ["word"], "received_at", size_s * SECOND,
                    [F.count(F.lit(1)).alias("count")]) \
        .select("window_start", "window_end", "word", "count")


def labeled_counts(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """Windowed counts finished by a label of word, count and window bounds."""
    c = windowed_counts(spark, data_dir, size_s)
    label = F.concat_ws("|", F.col("word"), F.col("count").cast("string"),
                        utc_text(F.col("window_start")), utc_text(F.col("window_end")))
    return c.select("word", "window_start", "window_end", "count", label.alias("label"))


def doubled_counts(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    c = windowed_counts(spark, data_dir, size_s)
    return c.select("window_start", "word", "count", (F.col("count") * 2).alias("doubled"))


def upper_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every line, upper-cased and prefixed with 'Processed: '."""
    t = text_lines(spark, data_dir).select("line_id", "value")
    return (t.select("line_id", F.posexplode(raw_pieces(F.col("value"))).alias("_p", "piece"))
             .select("line_id", (F.col("_p") + 1).cast("int").alias("position"),
                     F.concat(F.lit("Processed: "), F.upper("piece")).alias("processed")))


def running_lines(spark: SparkSession, data_dir: str, line_chunk: int = LINE_CHUNK) -> DataFrame:
    """Global running count of lines in line_id order, as a chunked scan."""
    t = text_lines(spark, data_dir).select("line_id")
    return running_count(t, "line_id", number_chunk(F.col("line_id"), line_chunk), "running_count")


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per word plus the grand total, as one rollup."""
    t = text_lines(spark, data_dir).select(F.explode(tokens(F.col("value"))).alias("word"))
    return (t.rollup("word").agg(F.count(F.lit(1)).alias("count"), F.grouping("word").alias("_g"))
             .select(F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.lit("word")).alias("level"),
                     "word", "count"))


def hourly_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = text_lines(spark, data_dir).select(
        hour_start(F.col("received_at")).alias("hour_start"),
        F.explode(tokens(F.col("value"))).alias("word"))
    counts = t.groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, ["hour_start"], "word", "count", k).select("hour_start", "rank", "word", "count")


def hourly_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Token occurrences and an HyperLogLog++ estimate of distinct tokens per hour."""
    t = text_lines(spark, data_dir).select(
        hour_start(F.col("received_at")).alias("hour_start"),
        F.explode(tokens(F.col("value"))).alias("word"))
    agg = t.groupBy("hour_start").agg(F.count(F.lit(1)).alias("tokens"),
                                      F.approx_count_distinct("word", rsd).alias("_d"))
    return agg.select("hour_start", "tokens", F.least("_d", "tokens").alias("distinct_words"))


def client_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and UTC day: lines, blank lines, tokens and distinct tokens.

    Lines are exploded with ``explode_outer`` so a blank line yields one row
    with a null token. The first level groups by (client, day, token): each
    line contributes exactly one row at position <= 1, which counts lines. The
    second level counts the non-null token groups, which gives the distinct
    tokens without a distinct aggregate.
    """
    t = text_lines(spark, data_dir).select(
        "client_id", utc_date(F.col("received_at")).alias("day"),
        F.posexplode_outer(tokens(F.col("value"))).alias("_p", "token"))
    first = t.groupBy("client_id", "day", "token").agg(
        F.count("token").alias("_occ"),
        F.sum(F.coalesce((F.col("_p") == 0).cast("bigint"), F.lit(1))).alias("_lines"),
        F.sum(F.col("token").isNull().cast("bigint")).alias("_blank"))
    return first.groupBy("client_id", "day").agg(
        F.sum("_lines").alias("lines"), F.sum("_blank").alias("blank_lines"),
        F.sum("_occ").alias("tokens"), F.count("token").alias("distinct_tokens"))
