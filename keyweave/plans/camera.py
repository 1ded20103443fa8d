"""Batch queries over the camera topic.

Each function takes the session and the folder holding the tables and returns
a DataFrame. All of them start from :func:`frames`: the validated,
de-duplicated frames of ``camera_messages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyweave.functions.parse import validate_camera_messages
from keyweave.functions.timecols import (hour_start, seconds_between, utc_date,
                                         utc_minute_of_day)
from keyweave.operators import frames as frame_ops
from keyweave.operators import rides as ride_ops
from keyweave.operators.detectors import departures
from keyweave.operators.scan import millis_chunk
from keyweave.operators.sequences import next_value, previous_value, sessions
from keyweave.operators.windows import (fill_empty_windows, periodic_status, sliding_sums,
                                        tumbling)
from keyweave.session import new_run_dir, stage
from keyweave.sources.tables import read_table

SECOND = 1_000_000
LATE_AFTER_S = 60


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "camera_messages")


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed frames: camera_id, ts, pass_count, msg_id, received_at."""
    return frame_ops.camera_frames(messages(spark, data_dir))


def staged_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frames written once to the shared folder, for plans that read
    them along several branches."""
    return stage(frames(spark, data_dir), "frames")


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages: msg_id, msg_key, received_at, payload, reason."""
    return frame_ops.camera_rejects(messages(spark, data_dir))


def repaired(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the frames recovered from known sender faults to the new folder ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "repaired_frames")
    frame_ops.repaired_frames(messages(spark, data_dir), read_table(spark, data_dir, "cameras")).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer key: rows, messages, invalid, duplicates and late frames.

    Copies of a msg_id are collapsed by grouping on the message's own columns
    (a hash aggregation that counts the copies). Frame winners are ranked
    within each (camera_id, ts), a group holding only that frame's messages.
    Everything is then summed per msg_key, null keys forming one row.
    """
    checked = validate_camera_messages(messages(spark, data_dir))
    per_msg = (checked.groupBy("msg_key", "msg_id", "valid", "camera_id", "ts", "received_at")
                      .agg(F.count(F.lit(1)).alias("copies")))
    w = Window.partitionBy("camera_id", "ts").orderBy("msg_id")
    valid = (per_msg.where("valid")
                    .withColumn("_winner", F.row_number().over(w) == 1))
    invalid = per_msg.where(~F.col("valid")).withColumn("_winner", F.lit(False))
    late = F.col("_winner") & (F.unix_micros("received_at") - F.unix_micros("ts") > LATE_AFTER_S * SECOND)
    return (valid.unionByName(invalid)
            .groupBy("msg_key").agg(
                F.sum("copies").cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("messages"),
                F.sum((~F.col("valid")).cast("bigint")).alias("invalid"),
                F.sum((F.col("valid") & ~F.col("_winner")).cast("bigint")).alias("duplicates"),
                F.sum(late.cast("bigint")).alias("late")))


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry against senders: camera_id, registered, frames, first_ts,
    last_ts, after_retired. Ids compare exactly."""
    cams = read_table(spark, data_dir, "cameras").select("camera_id", "retired_at")
    per_cam = (frames(spark, data_dir).join(cams, "camera_id", "left")
               .groupBy("camera_id").agg(
                   F.count(F.lit(1)).alias("frames"),
                   F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                   F.sum((F.col("ts") >= F.col("retired_at")).cast("bigint")).alias("after_retired")))
    registered = cams.select("camera_id", F.lit(True).alias("registered"))
    return (per_cam.join(registered, "camera_id", "full")
            .select("camera_id",
                    F.coalesce("registered", F.lit(False)).alias("registered"),
                    F.coalesce("frames", F.lit(0)).cast("bigint").alias("frames"),
                    "first_ts", "last_ts",
                    F.coalesce("after_retired", F.lit(0)).cast("bigint").alias("after_retired")))


def lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delay per camera and UTC hour of frame time.

    Delays are summed as whole microseconds in a decimal, so the sum is exact and
    cannot overflow: a frame sent with its time in seconds seems 56 years late.
    """
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return (frames(spark, data_dir).withColumn("_d", delay_us)
            .groupBy("camera_id", hour_start(F.col("ts")).alias("hour_start")).agg(
                F.count(F.lit(1)).alias("frames"),
                F.sum((F.col("_d") > LATE_AFTER_S * SECOND).cast("bigint")).alias("late_frames"),
                (F.max("_d") / F.lit(float(SECOND))).alias("max_delay_s"),
                (F.sum(F.col("_d").cast("decimal(20,0)")).cast("double") / F.count(F.lit(1)) / F.lit(float(SECOND)))
                .alias("mean_delay_s")))


def skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per producer key and each key's share of the table.

    The table total is a scalar subquery, computed once from partial counts.
    """
    m = messages(spark, data_dir)
    total = m.select(F.count(F.lit(1))).scalar()
    return (m.groupBy("msg_key").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("share", F.col("rows") / total))


def pass_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of head count per camera and
    hour, from mergeable quantile sketches (relative rank error 1/accuracy)."""
    q = F.percentile_approx("pass_count", [0.5, 0.9], accuracy)
    return (frames(spark, data_dir)
            .groupBy("camera_id", hour_start(F.col("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("frames"), q.alias("_q"))
            .select("camera_id", "hour_start", "frames",
                    F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")))


def window_counts(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """Frames and riders per camera and tumbling window of frame time."""
    return tumbling(frames(spark, data_dir), ["camera_id"], "ts", size_s * SECOND,
                    [F.count(F.lit(1)).alias("frames"),
                     F.sum(F.col("pass_count").cast("bigint")).alias("riders")]) \
        .select("camera_id", "window_start", "window_end", "frames", "riders")


def sliding_window_riders(spark: SparkSession, data_dir: str, size_s: int = 60,
                          slide_s: int = 10) -> DataFrame:
    """Frames and riders per camera in overlapping windows."""
    return sliding_sums(frames(spark, data_dir), ["camera_id"], "ts", size_s * SECOND,
                        slide_s * SECOND,
                        {"frames": F.count(F.lit(1)),
                         "riders": F.sum(F.col("pass_count").cast("bigint"))})


def all_camera_windows(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """Cameras, frames and riders across all cameras per window.

    Summed per (window, camera) first, so the distinct camera count is a plain
    count of the second level rather than a distinct aggregate.
    """
    per_cam = tumbling(frames(spark, data_dir), ["camera_id"], "ts", size_s * SECOND,
                       [F.count(F.lit(1)).alias("frames"),
                        F.sum(F.col("pass_count").cast("bigint")).alias("riders")])
    return (per_cam.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cameras"), F.sum("frames").alias("frames"),
        F.sum("riders").alias("riders")))


def window_profile(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """The ordered head counts of every camera window, and their peak.

    A window's frames are unique milliseconds, so a group holds at most
    ``size_s * 1000`` values.
    """
    return (tumbling(frames(spark, data_dir), ["camera_id"], "ts", size_s * SECOND,
                     [F.array_sort(F.collect_list(F.struct("ts", "pass_count"))).alias("_f"),
                      F.max("pass_count").alias("peak")], with_end=False)
            .select("camera_id", "window_start",
                    F.transform("_f", lambda s: s["pass_count"]).alias("counts"), "peak"))


def filled_windows(spark: SparkSession, data_dir: str, size_s: int = 10,
                   idle_s: int = 300) -> DataFrame:
    """Frames and riders per camera window, empty windows inside active
    spells included with zeros."""
    return fill_empty_windows(staged_frames(spark, data_dir), ["camera_id"], "ts", size_s * SECOND,
                              idle_s * SECOND,
                              {"frames": F.count(F.lit(1)),
                               "riders": F.sum(F.col("pass_count").cast("bigint"))})


def status_ticks(spark: SparkSession, data_dir: str, period_s: int = 60,
                 idle_s: int = 300) -> DataFrame:
    """A status row per active camera and minute tick."""
    return periodic_status(frames(spark, data_dir), ["camera_id"], "ts", "pass_count",
                           period_s * SECOND, idle_s * SECOND)


def peak_valley(spark: SparkSession, data_dir: str, threshold: int = 1) -> DataFrame:
    return ride_ops.classify_fixed(frames(spark, data_dir), threshold) \
        .select("camera_id", "ts", "pass_count", "status")


def _profiles(spark: SparkSession, data_dir: str):
    return ride_ops.hourly_thresholds(read_table(spark, data_dir, "cameras"),
                                      read_table(spark, data_dir, "ride_profiles"),
                                      read_table(spark, data_dir, "profile_hours"))


def classify_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak or valley per frame with the profile's hourly threshold."""
    settings, thresholds = _profiles(spark, data_dir)
    return (ride_ops.classify_hourly(frames(spark, data_dir), settings, thresholds, 1)
            .select("camera_id", "ts", "pass_count", "min_pass", "status"))


def debounced(spark: SparkSession, data_dir: str, threshold: int = 1, peak_frames: int = 3,
              valley_frames: int = 10) -> DataFrame:
    """Rides with fixed settings for every camera."""
    classified = ride_ops.classify_fixed(staged_frames(spark, data_dir), threshold)
    return ride_ops.debounced_rides(classified, peak_frames, valley_frames) \
        .select("camera_id", "start_time", "end_time", "riders")


def profile_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides with each camera's profile: camera_id, start_time, end_time,
    riders, closed_at. Cameras missing from the registry are skipped."""
    return rides_in(staged_frames(spark, data_dir), spark, data_dir)


def frames_by_profile(f: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """The frames of registered cameras, classified with the profiles in ``data_dir``."""
    settings, thresholds = _profiles(spark, data_dir)
    return ride_ops.classify_hourly(f, settings, thresholds, None)


def rides_in(f: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """The rides of any frames table, with the profiles registered in ``data_dir``."""
    return ride_ops.debounced_rides(frames_by_profile(f, spark, data_dir), F.col("peak_frames"), F.col("valley_frames"))


def _rides_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    settings, _ = _profiles(spark, data_dir)
    return profile_rides(spark, data_dir).join(
        settings.select("camera_id", "profile_id", "profile_name", "opens_min", "closes_min"),
        "camera_id")


def business_hour_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = _rides_with_profile(spark, data_dir)
    tod = utc_minute_of_day(F.col("end_time"))
    return (rides.where((tod >= F.col("opens_min")) & (tod < F.col("closes_min")))
                 .select("camera_id", "start_time", "end_time", "riders"))


def first_ride_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest in-hours departure per camera and UTC day. Each field is
    taken with ``min_by`` on its own, keeping aggregation buffers numeric."""
    rides = business_hour_rides(spark, data_dir)
    return (rides.groupBy("camera_id", utc_date(F.col("end_time")).alias("day")).agg(
        F.min_by("start_time", "end_time").alias("start_time"),
        F.min("end_time").alias("end_time"),
        F.min_by("riders", "end_time").alias("riders")))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = profile_rides(spark, data_dir)
    return (rides.groupBy("camera_id", utc_date(F.col("end_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum("riders").alias("riders"),
        F.min("end_time").alias("first_departure"), F.max("end_time").alias("last_departure"))
        .withColumn("mean_riders", F.col("riders") / F.col("rides")))


def headways(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = profile_rides(spark, data_dir).select("camera_id", "end_time")
    prev = previous_value(rides, ["camera_id"], ["end_time"], millis_chunk(F.col("end_time")),
                          "end_time", "prev_end_time")
    return (prev.where(F.col("prev_end_time").isNotNull())
                .select("camera_id", "end_time", "prev_end_time",
                        seconds_between(F.col("end_time"), F.col("prev_end_time")).alias("headway_s")))


def site_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = _rides_with_profile(spark, data_dir)
    per_cam = (rides.groupBy("profile_id", "profile_name",
                             hour_start(F.col("end_time")).alias("hour_start"), "camera_id")
               .agg(F.count(F.lit(1)).alias("rides"), F.sum("riders").alias("riders")))
    return per_cam.groupBy("profile_id", "profile_name", "hour_start").agg(
        F.count(F.lit(1)).alias("cameras"), F.sum("rides").alias("rides"),
        F.sum("riders").alias("riders"))


def inactivity(spark: SparkSession, data_dir: str, gap_s: int = 10) -> DataFrame:
    """A report per silence: no next frame within ``gap_s`` after a frame."""
    return silences_in(staged_frames(spark, data_dir), gap_s)


def silences_in(f: DataFrame, gap_s: int = 10) -> DataFrame:
    f = f.select("camera_id", "ts")
    nxt = next_value(f, ["camera_id"], ["ts"], millis_chunk(F.col("ts")), "ts", "_next")
    gap = gap_s * SECOND
    due = F.col("_next").isNull() | (F.unix_micros("_next") - F.unix_micros("ts") > gap)
    return nxt.where(due).select("camera_id", F.col("ts").alias("last_seen"),
                                 F.timestamp_micros(F.unix_micros("ts") + gap).alias("reported_at"))


def camera_sessions(spark: SparkSession, data_dir: str, gap_s: int = 10) -> DataFrame:
    f = staged_frames(spark, data_dir).select("camera_id", "ts", "pass_count")
    tagged = sessions(f, ["camera_id"], "ts", millis_chunk(F.col("ts")), gap_s * SECOND,
                      "started_at")
    return tagged.groupBy("camera_id", "started_at").agg(
        F.max("ts").alias("last_frame_at"), F.count(F.lit(1)).alias("frames"),
        F.sum(F.col("pass_count").cast("bigint")).alias("riders"))


def ride_departures(spark: SparkSession, data_dir: str, span_s: int = 10,
                    threshold: int = 5) -> DataFrame:
    return departures_in(frames(spark, data_dir), span_s, threshold)


def departures_in(f: DataFrame, span_s: int = 10, threshold: int = 5) -> DataFrame:
    f = f.select("camera_id", "ts", "pass_count")
    return departures(f, ["camera_id"], "ts", "pass_count", span_s * SECOND, threshold) \
        .select("camera_id", F.col("ts").alias("departed_at"), "people")


def coded_ride_cycles(spark: SparkSession, data_dir: str, threshold: int = 1, peaks: int = 3,
                      valleys: int = 10) -> DataFrame:
    return ride_ops.coded_cycles(staged_frames(spark, data_dir), threshold, peaks, valleys)


def event_timers(spark: SparkSession, data_dir: str, delay_s: int = 5) -> DataFrame:
    """Each frame, plus a timer row ``delay_s`` later for every frame whose
    timer is reached by the final watermark (the greatest frame time)."""
    return timers_in(frames(spark, data_dir), delay_s)


def timers_in(f: DataFrame, delay_s: int = 5) -> DataFrame:
    f = f.select("camera_id", "ts")
    final_wm = f.select(F.max("ts")).scalar()
    at = F.timestamp_micros(F.unix_micros("ts") + delay_s * SECOND)
    rows = f.select("camera_id", "ts", F.explode(F.array(
        F.struct(F.lit("frame").alias("kind"), F.col("ts").alias("at")),
        F.struct(F.lit("timer").alias("kind"), at.alias("at")))).alias("_e"))
    return (rows.select("camera_id", "ts", "_e.kind", "_e.at")
                .where((F.col("kind") == "frame") | (F.col("at") <= final_wm)))


def frame_gaps(spark: SparkSession, data_dir: str, gap_s: int = 10) -> DataFrame:
    """Frames received against frames expected per camera session.

    Sessions split where a camera sends nothing for more than ``gap_s``. A
    registered camera should send one frame every ``frame_period_s`` while on,
    so a session from first to last frame expects
    ``floor(span / period) + 1`` frames; ``missing`` is the shortfall (0 when
    the camera sent as many or more). Cameras missing from the registry have
    no period and are left out.
    """
    cams = read_table(spark, data_dir, "cameras").select("camera_id", "frame_period_s")
    per_session = camera_sessions(spark, data_dir, gap_s).join(cams, "camera_id")
    span_s = seconds_between(F.col("last_frame_at"), F.col("started_at"))
    expected = (F.floor(span_s / F.col("frame_period_s")) + 1).cast("bigint")
    return per_session.select(
        "camera_id", "started_at", "last_frame_at", "frame_period_s", "frames",
        expected.alias("expected_frames"),
        F.greatest(expected - F.col("frames"), F.lit(0)).cast("bigint").alias("missing"))
