"""Streaming jobs run over the tables, each to completion in a fresh folder
under the session's shared checkpoint folder.

Text and sensor lines are streamed through the ordered feed source, which
delivers them in id order; that order is what the watermark of the word
count and the streak counters rely on. The camera topic is streamed with the
file source, since ingest does not depend on order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.functions.parse import sensor_readings
from keyweave.operators.machines import CycleMachine, RideMachine
from keyweave.plans import camera, sensors
from keyweave.session import new_run_dir
from keyweave.sources import ordered_feed
from keyweave.sources.tables import SCHEMAS, read_table, read_table_stream, table_path
from keyweave.streaming import camera_timers, camera_updates, delivery, detection, jobs


def feed_stream(spark: SparkSession, data_dir: str, name: str, order: str) -> DataFrame:
    """A table streamed in ``order`` through the ordered feed source."""
    ordered_feed.register(spark)
    return (spark.readStream.format(ordered_feed.FORMAT).schema(SCHEMAS[name])
            .option("path", table_path(data_dir, name)).option("order", order).load())


def feed_batch(spark: SparkSession, data_dir: str, name: str, order: str) -> DataFrame:
    ordered_feed.register(spark)
    return (spark.read.format(ordered_feed.FORMAT).schema(SCHEMAS[name])
            .option("path", table_path(data_dir, name)).option("order", order).load())


def text_feed_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text line served through the user-written partitioned source."""
    return feed_batch(spark, data_dir, "text_lines", "line_id")


def camera_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the camera ingest job on the topic stream; return the frames table."""
    run = new_run_dir(spark, "camera_ingest")
    jobs.camera_ingest_job(spark, read_table_stream(spark, data_dir, "camera_messages"),
                           f"{run}/out", f"{run}/checkpoint")
    return jobs.frames_table(spark, f"{run}/out")


def sensor_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming alert job; return its alerts."""
    run = new_run_dir(spark, "sensor_alerts")
    jobs.sensor_alert_job(spark, feed_stream(spark, data_dir, "sensor_lines", "line_no"),
                          f"{run}/out", f"{run}/checkpoint")
    return jobs.alerts(spark, f"{run}/out")


# Alerts of so many lines in a row go out together.
PORTION_LINES = 100_000


def delivered_alerts(spark: SparkSession, data_dir: str, sink: delivery.Sink | None = None,
                     job_dir: str | None = None) -> DataFrame | None:
    """Run the alert job and hand every alert to ``sink`` once (see :mod:`keyweave.streaming.delivery`).

    Rows have line_no, sensor_id, read_us (epoch microseconds) and message. Without a sink, a
    rehearsed one keeps the alerts and fails once; its alerts are returned.
    """
    job_dir = job_dir or new_run_dir(spark, "delivered_alerts")
    jobs.sensor_alert_job(spark, feed_stream(spark, data_dir, "sensor_lines", "line_no"), f"{job_dir}/out", f"{job_dir}/checkpoint")
    # Alerts of one batch never change, so neither do portions of a batch.
    alerts = jobs.read_alert_batches(spark, f"{job_dir}/out").select(
        "batch_id", "line_no", "sensor_id", F.unix_micros("read_at").alias("read_us"), "message")
    portion = F.format_string("%d-%d", "batch_id", F.floor(F.col("line_no") / PORTION_LINES))
    delivery.deliver(alerts, portion, "line_no", sink or delivery.RehearsedSink(f"{job_dir}/kept"), f"{job_dir}/delivered")
    if sink:
        return None
    kept = delivery.RehearsedSink.kept(spark, f"{job_dir}/kept", "line_no bigint, sensor_id string, read_us bigint, message string")
    return kept.select("line_no", "sensor_id", F.timestamp_micros("read_us").alias("read_at"), "message")


def median_line(spark: SparkSession, data_dir: str, table: str, column: str) -> int:
    """About the middle id of a table, from partial summaries of its parts; 0 for an empty table."""
    return int(read_table(spark, data_dir, table).select(F.percentile_approx(column, 0.5)).first()[0] or 0)


def streak_reseed(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Stop the alert job after line ``cut``, export its streak counters as a
    table, seed a new job with them and feed it only the unread lines.

    Returns the alerts of both jobs together (sensor_id, line_no, read_at,
    streak), which equal one uninterrupted run.
    """
    if cut is None:
        cut = median_line(spark, data_dir, "sensor_lines", "line_no")
    run = new_run_dir(spark, "streak_reseed")
    lines = feed_stream(spark, data_dir, "sensor_lines", "line_no")
    jobs.sensor_alert_job(spark, lines.where(F.col("line_no") <= cut),
                          f"{run}/first", f"{run}/first_checkpoint")
    jobs.streak_state(spark, f"{run}/first").write.mode("overwrite").parquet(f"{run}/streak_state")
    seeded = spark.read.parquet(f"{run}/streak_state")
    jobs.sensor_alert_job(spark, lines.where(F.col("line_no") > cut),
                          f"{run}/second", f"{run}/second_checkpoint", initial_state=seeded)
    cols = ["sensor_id", "line_no", "read_at", "streak"]
    return jobs.alerts(spark, f"{run}/first").select(*cols).unionByName(
        jobs.alerts(spark, f"{run}/second").select(*cols))


def word_count_stream(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """Run the streaming windowed word count to completion; return its rows."""
    run = new_run_dir(spark, "word_count")
    jobs.word_count_window_job(spark, feed_stream(spark, data_dir, "text_lines", "line_id"),
                               f"{run}/out", f"{run}/checkpoint", size_s)
    return jobs.word_counts(spark, f"{run}/out")


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "tokens")
    jobs.token_stream_job(spark, feed_stream(spark, data_dir, "text_lines", "line_id"),
                          f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").drop("batch_id")


def word_pair_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "word_pairs")
    jobs.word_pair_stream_job(spark, feed_stream(spark, data_dir, "text_lines", "line_id"),
                              f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out/pairs").drop("batch_id")


def keyed_pass_through_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "keyed_pass_through")
    jobs.keyed_pass_through_job(spark, feed_stream(spark, data_dir, "text_lines", "line_id"),
                                f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out/records").drop("batch_id")


# --- detectors on running feeds -------------------------------------------------------
#
# Late rows fall into place however late they are. A job may be stopped and started again:
# give the same ``job_dir`` to go on where it stopped.

def frame_timer_stream(spark: SparkSession, data_dir: str, delay_s: int = 5,
                       job_dir: str | None = None) -> DataFrame:
    """Each frame passed on and its event-time timer fired ``delay_s`` later, up to the
    greatest frame time so far."""
    return camera_timers.frame_timer_job(spark, read_table_stream(spark, data_dir, "camera_messages"),
                                         job_dir or new_run_dir(spark, "frame_timers"), delay_s)


def inactivity_stream(spark: SparkSession, data_dir: str, gap_s: int = 10,
                      job_dir: str | None = None) -> DataFrame:
    """A report for each silence of a camera, the one after its last frame included."""
    return camera_timers.silence_job(spark, read_table_stream(spark, data_dir, "camera_messages"),
                                     job_dir or new_run_dir(spark, "inactivity"), gap_s).drop("reported")


def status_stream(spark: SparkSession, data_dir: str, period_s: int = 60, idle_s: int = 300,
                  job_dir: str | None = None) -> DataFrame:
    """A status row per active camera and minute, up to the greatest frame time so far."""
    return camera_updates.status_job(spark, read_table_stream(spark, data_dir, "camera_messages"),
                                     job_dir or new_run_dir(spark, "status"), period_s, idle_s)


def departure_stream(spark: SparkSession, data_dir: str, span_s: int = 10, threshold: int = 5,
                     job_dir: str | None = None) -> DataFrame:
    """The table of departures: more than ``threshold`` people within ``span_s``."""
    return detection.departure_job(spark, read_table_stream(spark, data_dir, "camera_messages"),
                                   job_dir or new_run_dir(spark, "departures"), span_s, threshold)


def cycle_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """The table of cycles of the cumulative peak and valley counters."""
    return detection.machine_job(
        spark, read_table_stream(spark, data_dir, "camera_messages"), job_dir or new_run_dir(spark, "cycles"),
        CycleMachine(), "cycles", "camera_id string, closed_at timestamp, people bigint")


def ride_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """The table of rides with each camera's profile, one row per (camera_id, start_time)."""
    return detection.machine_job(
        spark, read_table_stream(spark, data_dir, "camera_messages"), job_dir or new_run_dir(spark, "rides"),
        RideMachine(), "rides",
        "camera_id string, start_time timestamp, end_time timestamp, riders bigint, closed_at timestamp",
        lambda frames: camera.frames_by_profile(frames, spark, data_dir))


def read_time_streak_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Five-in-a-row alerts with each sensor's readings placed by read_at."""
    job_dir = job_dir or new_run_dir(spark, "read_time_streaks")
    lines = feed_stream(spark, data_dir, "sensor_lines", "line_no")
    jobs.foreach_batch_sink(lines, f"{job_dir}/checkpoint",
                            lambda batch, i: jobs.write_batch(batch, f"{job_dir}/lines", i))
    landed = jobs.read_batches(spark, f"{job_dir}/lines", SCHEMAS["sensor_lines"])
    return sensors.read_time_alerts_in(sensor_readings(landed))


def word_timer_stream(spark: SparkSession, data_dir: str, delay_s: int = 5,
                      buckets: int = 256) -> DataFrame:
    """Each token passed on with its own timer marker ``delay_s`` after arrival;
    run to completion, every marker fires.

    Tokens are keyed by a hash bucket of their line, so a frequent word spreads over
    all keys, and each key serves many tokens in one vectorized call. The records are
    also printed as text lines, to ``text`` beside the rows.
    """
    from keyweave.functions.text import tokens
    from keyweave.plans.text import TIMER_LABEL
    from keyweave.streaming.timers import TOKEN_TIMER_OUT, TokenTimers

    def words(lines: DataFrame) -> DataFrame:
        return lines.select("line_id", "received_at", F.coalesce(tokens(F.col("value")), F.array()).alias("words"),
                            F.pmod(F.xxhash64("line_id"), F.lit(buckets)).alias("line_bucket"))

    lines = feed_stream(spark, data_dir, "text_lines", "line_id")
    run = new_run_dir(spark, "word_timers")
    jobs.event_time_job(spark, lines, "line_bucket", "received_at", TokenTimers(delay_s, TIMER_LABEL),
                        TOKEN_TIMER_OUT, f"{run}/out", f"{run}/checkpoint", prepare=words,
                        marker_col="client_id")
    rows = jobs.event_rows(spark, f"{run}/out", TOKEN_TIMER_OUT)
    rows.select(F.format_string("(%s,%d)", "word", "count")).write.text(f"{run}/out/text")
    return rows
