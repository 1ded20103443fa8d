"""Batch queries over the sensor feed (CSV lines of ``sensor_id,temperature``).

Arrival order is ``line_no``; reading-time order is ``(read_at, line_no)``.
Every per-sensor sequence query runs as chunked prefix scans, so a sensor
holding a large share of the lines does not land in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.functions.parse import parse_sensor_lines, sensor_readings
from keyweave.functions.timecols import seconds_between, utc_date
from keyweave.operators.detectors import (breach_runs, burst_counts, first_per_window,
                                          streak_alerts)
from keyweave.operators.scan import LINE_CHUNK, Agg, keyed_scan, last_n, micros_chunk, number_chunk
from keyweave.operators.sequences import expiring_totals, previous_value, running_totals
from keyweave.operators.windows import tumbling
from keyweave.session import stage
from keyweave.sources.tables import read_table

SECOND = 1_000_000
BREACH_ABOVE = 50
STREAK = 5
# Reading-time chunks of 2^32 microseconds (about 72 minutes).
READ_CHUNK_US = 1 << 32


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings: line_no, sensor_id, temperature, read_at, gateway."""
    return sensor_readings(lines(spark, data_dir))


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its parse: line_no, sensor_id, temperature, read_at,
    gateway, valid, error."""
    return parse_sensor_lines(lines(spark, data_dir)).select(
        "line_no", "sensor_id", "temperature", "read_at", "gateway", "valid", "error")


def _arrival_chunk(width: int = LINE_CHUNK):
    return number_chunk(F.col("line_no"), width)


def _read_chunk():
    return micros_chunk(F.col("read_at"), READ_CHUNK_US)


def _breach():
    return F.col("temperature") > BREACH_ABOVE


def alerts(spark: SparkSession, data_dir: str, n: int = STREAK, line_chunk: int = LINE_CHUNK) -> DataFrame:
    """Five-in-a-row alerts in arrival order: sensor_id, line_no, read_at,
    streak, message."""
    hits = streak_alerts(readings(spark, data_dir), ["sensor_id"], ["line_no"],
                         _arrival_chunk(line_chunk), _breach(), n)
    return hits.select("sensor_id", "line_no", "read_at", F.lit(n).alias("streak"),
                       alert_message(F.col("sensor_id"), F.lit(n)).alias("message"))


def alert_message(sensor_id, streak):
    return F.format_string("sensor %s read above %d degrees %d times in a row",
                           sensor_id, F.lit(BREACH_ABOVE), streak)


def alert_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each alert fires: from the reading that completes it to its landing."""
    completing = alerts(spark, data_dir).select("line_no", "sensor_id")
    landed = lines(spark, data_dir).select("line_no", "gateway", "read_at", "landed_at")
    delay_us = F.unix_micros("landed_at") - F.unix_micros("read_at")
    return completing.join(landed, "line_no").select(
        "line_no", "sensor_id", "gateway", "read_at", "landed_at", (delay_us / float(SECOND)).alias("delay_s"))


def alerts_by_read_time(spark: SparkSession, data_dir: str, n: int = STREAK) -> DataFrame:
    """The streak alert with readings in (read_at, line_no) order."""
    return read_time_alerts_in(readings(spark, data_dir), n)


def read_time_alerts_in(rows: DataFrame, n: int = STREAK) -> DataFrame:
    hits = streak_alerts(rows, ["sensor_id"], ["read_at", "line_no"],
                         _read_chunk(), _breach(), n)
    return hits.select("sensor_id", "line_no", "read_at", F.lit(n).alias("streak"))


def window_stats(spark: SparkSession, data_dir: str, size_s: int = 60) -> DataFrame:
    return tumbling(readings(spark, data_dir), ["sensor_id"], "read_at", size_s * SECOND,
                    [F.count(F.lit(1)).alias("n"), F.min("temperature").alias("min_temp"),
                     F.max("temperature").alias("max_temp"),
                     F.avg("temperature").alias("mean_temp")], with_end=False) \
        .select("sensor_id", "window_start", "n", "min_temp", "max_temp", "mean_temp")


def data_quality(spark: SparkSession, data_dir: str, late_after_s: int = 60) -> DataFrame:
    """Per gateway: lines, rejects, resends, late lines and worst delay.

    Lines are first grouped by (gateway, line, read_at): every line after the
    first of such a group is a resend. A second, small aggregation sums per
    gateway.
    """
    p = parse_sensor_lines(lines(spark, data_dir))
    delay = seconds_between(F.col("landed_at"), F.col("read_at"))
    first = (p.groupBy("gateway", "line", "read_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((~F.col("valid")).cast("bigint")).alias("_rej"),
        F.sum((delay > late_after_s).cast("bigint")).alias("_late"),
        F.max(delay).alias("_maxd")))
    return first.groupBy("gateway").agg(
        F.sum("_n").alias("lines"), F.sum("_rej").alias("rejects"),
        F.sum(F.col("_n") - 1).alias("resends"), F.sum("_late").alias("late"),
        F.max("_maxd").alias("max_delay_s"))


def throttled_alerts(spark: SparkSession, data_dir: str, width_s: int = 30) -> DataFrame:
    """The first breach per sensor and aligned window, by read_at then line_no."""
    breaches = (readings(spark, data_dir).where(_breach())
                .select("sensor_id", "read_at", "line_no", "temperature"))
    return first_per_window(breaches, ["sensor_id"], "read_at", width_s * SECOND,
                            ["read_at", "line_no"]) \
        .select("sensor_id", "window_start", "line_no", "read_at", "temperature")


def breach_bursts(spark: SparkSession, data_dir: str, span_s: int = 30,
                  at_least: int = 5) -> DataFrame:
    breaches = (readings(spark, data_dir).where(_breach())
                .select("line_no", "sensor_id", "read_at"))
    counted = burst_counts(breaches, ["sensor_id"], "read_at", span_s * SECOND, "breaches")
    return counted.where(F.col("breaches") >= at_least) \
        .select("line_no", "sensor_id", "read_at", "breaches")


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line routed to 'reject', 'breach' or 'normal'."""
    p = parse_sensor_lines(lines(spark, data_dir))
    route = (F.when(~F.col("valid"), F.lit("reject"))
              .when(_breach(), F.lit("breach")).otherwise(F.lit("normal")))
    return p.select("line_no", route.alias("route"), "sensor_id", "temperature")


def running_average(spark: SparkSession, data_dir: str, line_chunk: int = LINE_CHUNK) -> DataFrame:
    r = readings(spark, data_dir).select("line_no", "sensor_id", "temperature")
    out = running_totals(r, ["sensor_id"], ["line_no"], _arrival_chunk(line_chunk), "temperature")
    return out.select("line_no", "sensor_id", "temperature", "n", "total",
                      (F.col("total") / F.col("n")).alias("mean"))


def recent_readings(spark: SparkSession, data_dir: str, n: int = 5, line_chunk: int = LINE_CHUNK) -> DataFrame:
    r = readings(spark, data_dir).select("line_no", "sensor_id", "temperature")
    out = last_n(r, ["sensor_id"], ["line_no"], _arrival_chunk(line_chunk), "temperature", n, "recent")
    return out.select("line_no", "sensor_id", "recent")


def expiring(spark: SparkSession, data_dir: str, gap_s: int = 10) -> DataFrame:
    r = readings(spark, data_dir).select("line_no", "sensor_id", "temperature", "read_at")
    out = expiring_totals(r, ["sensor_id"], ["read_at", "line_no"], _read_chunk(), "read_at",
                          "temperature", gap_s * SECOND)
    return out.select("line_no", "sensor_id", "segment_start", "n", "total")


def overheat_episodes(spark: SparkSession, data_dir: str, line_chunk: int = LINE_CHUNK) -> DataFrame:
    """Maximal runs of above-50 readings per sensor in arrival order."""
    r = readings(spark, data_dir).select("line_no", "sensor_id", "temperature", "read_at")
    runs = breach_runs(r, ["sensor_id"], ["line_no"], _arrival_chunk(line_chunk), _breach())
    return runs.groupBy("sensor_id", "_run").agg(
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("max_temp"),
        F.min_by("read_at", "line_no").alias("started_at"),
        F.max_by("read_at", "line_no").alias("ended_at")).drop("_run")


def overheat_incidents(spark: SparkSession, data_dir: str, at_least: int = STREAK,
                       read_chunk_us: int = READ_CHUNK_US) -> DataFrame:
    """Overheating that sensors of a gateway show at the same time, as one incident.

    Episodes of at least ``at_least`` readings whose times overlap or touch, also
    through others, form an incident: gateway, started_at, ended_at, sensors,
    episodes, max_temp. An episode belongs to the gateway of its first reading.
    """
    runs = breach_runs(readings(spark, data_dir), ["sensor_id"], ["line_no"], _arrival_chunk(), _breach())
    episodes = stage(runs.groupBy("sensor_id", "_run").agg(
        F.min_by("gateway", "line_no").alias("gateway"), F.min("line_no").alias("line_no"),
        F.min("read_at").alias("from"), F.max("read_at").alias("to"),
        F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("max_temp")).where(F.col("readings") >= at_least),
        "episodes")
    in_order = (["gateway"], ["from", "line_no"], micros_chunk(F.col("from"), read_chunk_us))
    reached = keyed_scan(episodes, *in_order, [Agg("_reached", "max", F.col("to"))], inclusive=False)
    opens = F.when(F.col("_reached").isNull() | (F.col("from") > F.col("_reached")), F.col("from"))
    per_sensor = (keyed_scan(reached, *in_order, [Agg("started_at", "max", opens)])
                  .groupBy("gateway", "started_at", "sensor_id").agg(
                      F.max("to").alias("to"), F.count(F.lit(1)).alias("episodes"), F.max("max_temp").alias("max_temp")))
    return per_sensor.groupBy("gateway", "started_at").agg(
        F.max("to").alias("ended_at"), F.count(F.lit(1)).alias("sensors"),
        F.sum("episodes").alias("episodes"), F.max("max_temp").alias("max_temp"))


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    a = alerts(spark, data_dir)
    return a.groupBy("sensor_id", utc_date(F.col("read_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.min("read_at").alias("first_alert_at"),
        F.max("read_at").alias("last_alert_at"))


def gateway_silence(spark: SparkSession, data_dir: str, gap_s: int = 600) -> DataFrame:
    """Gaps of more than ``gap_s`` between consecutive landings per gateway."""
    l = lines(spark, data_dir).select("gateway", "landed_at", "line_no")
    prev = previous_value(l, ["gateway"], ["landed_at", "line_no"],
                          micros_chunk(F.col("landed_at"), READ_CHUNK_US), "landed_at", "_prev")
    silence = seconds_between(F.col("landed_at"), F.col("_prev"))
    return (prev.where(F.col("_prev").isNotNull() & (silence > gap_s))
                .select("gateway", F.col("_prev").alias("silent_from"),
                        F.col("landed_at").alias("silent_to"), silence.alias("silence_s")))


def deltas(spark: SparkSession, data_dir: str, line_chunk: int = LINE_CHUNK) -> DataFrame:
    r = readings(spark, data_dir).select("line_no", "sensor_id", "temperature")
    prev = previous_value(r, ["sensor_id"], ["line_no"], _arrival_chunk(line_chunk), "temperature",
                          "prev_temperature")
    return prev.select("line_no", "sensor_id", "temperature", "prev_temperature",
                       F.try_subtract("temperature", "prev_temperature").alias("delta"))


def hotter(first: Column, second: Column) -> Column:
    """The reading with the higher temperature, the first of the two when equal."""
    return F.when(second["temperature"] > first["temperature"], second).otherwise(first)


def folded_readings(spark: SparkSession, data_dir: str,
                    fold: Callable[[Column, Column], Column] = hotter, size_s: int = 10) -> DataFrame:
    """The readings of each gateway and window folded into one, in line_no order.

    ``fold`` takes two readings (line_no, sensor_id, read_at, temperature) and returns
    one. A lone reading stays as it is. Only one window's readings are held together.
    """
    reading = F.struct("line_no", "sensor_id", "read_at", "temperature")
    rows = tumbling(readings(spark, data_dir), ["gateway"], "read_at", size_s * SECOND,
                    [F.array_sort(F.collect_list(reading)).alias("_all")], with_end=False)
    kept = F.aggregate(F.slice("_all", 2, F.size("_all")), F.element_at("_all", 1), fold)
    return rows.select("gateway", "window_start", kept.alias("_kept")).select("gateway", "window_start", "_kept.*")
