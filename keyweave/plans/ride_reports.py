"""Reports that weigh rides against the frames and departures around them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.functions.timecols import utc_date
from keyweave.operators.history import detections_over_time, frame_versions
from keyweave.operators.machines import RideMachine
from keyweave.operators.rides import PEAK, VALLEY, class_runs, episodes_of
from keyweave.operators.scan import Agg, keyed_scan, millis_chunk
from keyweave.operators.sequences import previous_value, running_totals
from keyweave.plans.camera import departures_in, frames_by_profile, rides_in, staged_frames
from keyweave.session import new_run_dir, stage
from keyweave.sources.tables import read_table
from keyweave.streaming.jobs import read_batches, write_batch


def ride_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue before each ride: people counted since the camera's previous ride ended.

    Columns: camera_id, start_time, end_time, waiting, riders and wait_ratio (waiting
    people per rider, null for a ride without riders). Every frame between two rides
    counts, whatever its class. Both ends of a ride are frames, so the queue is the
    difference of two running totals.
    """
    frames = staged_frames(spark, data_dir)
    totals = running_totals(frames.select("camera_id", "ts", "pass_count"), ["camera_id"], ["ts"],
                            millis_chunk(F.col("ts")), "pass_count")
    ends = rides_in(frames, spark, data_dir).select(
        "camera_id", "start_time", "end_time", "riders", F.explode(F.array("start_time", "end_time")).alias("ts"))
    counted = stage(ends.join(totals, ["camera_id", "ts"]).groupBy("camera_id", "start_time", "end_time", "riders").agg(
        F.min(F.col("total") - F.col("pass_count")).alias("before"), F.max("total").alias("through")), "ride_totals")
    waits = previous_value(counted, ["camera_id"], ["end_time"], millis_chunk(F.col("end_time")), "through", "previous")
    return (waits.withColumn("waiting", F.col("before") - F.coalesce("previous", F.lit(0)))
            .select("camera_id", "start_time", "end_time", "waiting", "riders",
                    F.try_divide("waiting", "riders").alias("wait_ratio")))


def _each(values: Sequence[int]) -> Column:
    return F.explode(F.array(*[F.lit(v) for v in values]))


def settings_backtest(spark: SparkSession, data_dir: str, peak_frames: Sequence[int] = (2, 3, 5),
                      valley_frames: Sequence[int] = (5, 10, 20), min_pass: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Rides under every combination of settings, compared with the burst departures.

    One row per camera and setting: rides, riders, confirmed (rides during which a
    departure was seen) and missed (departures outside all rides). Frames are cut into
    runs once per ``min_pass``; the other settings only regroup those runs.
    """
    keys = ["camera_id", "peak_frames", "valley_frames", "min_pass"]

    def for_each_length(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("peak_frames", _each(peak_frames))
                .withColumn("valley_frames", _each(valley_frames)))

    frames = staged_frames(spark, data_dir)
    classified = (frames.select("camera_id", "ts", "pass_count", _each(min_pass).alias("min_pass"))
                  .withColumn("status", F.when(F.col("pass_count") >= F.col("min_pass"), PEAK).otherwise(VALLEY)))
    runs = stage(class_runs(classified, ["camera_id", "min_pass"]).drop("last_count"), "runs")
    rides = (episodes_of(for_each_length(runs), keys, F.col("peak_frames"), F.col("valley_frames"))
             .where("ended and start_time is not null")
             .select(*keys, F.col("start_time").alias("at"), F.lit(0).alias("departure"), "end_time", "riders"))
    departures = (for_each_length(departures_in(frames).withColumn("min_pass", _each(min_pass)))
                  .select(*keys, F.col("departed_at").alias("at"), F.lit(1).alias("departure")))
    # A departure belongs to the last ride that began by then, if it had not ended.
    events = stage(rides.unionByName(departures, allowMissingColumns=True), "rides_and_departures")
    is_ride = F.col("departure") == 0
    held = ~is_ride & F.coalesce(F.col("at") <= F.col("ride.end_time"), F.lit(False))
    per_ride = (keyed_scan(events, keys, ["at", "departure"], millis_chunk(F.col("at")),
                           [Agg("ride", "max", F.when(is_ride, F.struct("at", "end_time")))])
                .groupBy(*keys, F.when(is_ride | held, F.col("ride.at")).alias("ride"))
                .agg(F.count_if(is_ride).alias("rides"), F.sum("riders").alias("riders"),
                     F.max(held.cast("int")).alias("confirmed"), F.count_if(~is_ride & ~held).alias("missed")))
    cameras = for_each_length(frames.select("camera_id").distinct().withColumn("min_pass", _each(min_pass)))
    figures = ["rides", "riders", "confirmed", "missed"]
    return (per_ride.drop("ride").unionByName(cameras, allowMissingColumns=True).groupBy(*keys)
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in figures]))


def board_of(frames: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """How each registered camera stands after ``frames``.

    Columns: camera_id, last_frame_at, last_pass_count, last_departed_at and last_riders
    (of its latest ride, null if none), and boarded: riders of the episode still open.
    ``frames`` is read once; the rest follows from its runs.
    """
    keys = ["camera_id", "peak_frames", "valley_frames"]
    runs = stage(class_runs(frames_by_profile(frames, spark, data_dir), keys), "runs")
    last_frames = runs.groupBy("camera_id").agg(
        F.max("run_end").alias("last_frame_at"), F.max_by("last_count", "run_end").alias("last_pass_count"))
    departed = F.when(F.col("ended"), F.col("end_time"))
    rides = (episodes_of(runs, keys, F.col("peak_frames"), F.col("valley_frames"))
             .groupBy("camera_id").agg(
                 F.max(departed).alias("last_departed_at"), F.max_by("riders", departed).alias("last_riders"),
                 F.coalesce(F.sum(F.when(~F.col("ended"), F.col("riders"))), F.lit(0)).alias("boarded")))
    return last_frames.join(rides, "camera_id")


# --- rides as they were known at earlier moments --------------------------------------

def rides_over_time(spark: SparkSession, data_dir: str, moment_of: Callable[[Column], Column]) -> DataFrame:
    """The rides known at each moment, with each camera's profile (see :mod:`keyweave.operators.history`)."""
    frames = frame_versions(read_table(spark, data_dir, "camera_messages"), moment_of)
    return detections_over_time(frames_by_profile(frames, spark, data_dir), RideMachine())


def restated_reports(spark: SparkSession, data_dir: str, grace_s: int = 3600, out_dir: str | None = None) -> DataFrame:
    """Daily ride reports as published, ``grace_s`` after the end of each day, against the final ones.

    Writes one row per camera and day found in either report to the new folder ``out_dir``.
    """
    day = 86_400_000_000
    rides = rides_over_time(spark, data_dir, lambda received: F.floor(
        (F.unix_micros(received) - grace_s * 1_000_000) / F.lit(day)) + 1)
    # Moment n publishes the day that begins n - 1 days after the epoch.
    published_at = F.floor(F.unix_micros("end_time") / F.lit(day)) + 1
    published = (F.col("since") <= published_at) & (F.col("until").isNull() | (F.col("until") > published_at))
    final = F.col("until").isNull()
    figures = [f(when).alias(f"{name}_{what}") for name, when in (("published", published), ("final", final)) for what, f in (
        ("rides", F.count_if), ("riders", lambda w: F.coalesce(F.sum(F.when(w, F.col("riders"))), F.lit(0))))]
    out_dir = out_dir or new_run_dir(spark, "restated_reports")
    (rides.groupBy("camera_id", utc_date(F.col("end_time")).alias("day")).agg(*figures)
     .where("published_rides > 0 or final_rides > 0")
     .withColumn("restated", F.expr("published_rides != final_rides or published_riders != final_riders"))
     .write.parquet(out_dir))
    return spark.read.parquet(out_dir)


RIDE_CHANGES = ("changed_at timestamp, camera_id string, start_time timestamp, change string, end_time timestamp, "
                "riders bigint, closed_at timestamp")


def publish_ride_changes(spark: SparkSession, data_dir: str, step_s: int = 3600, out_dir: str | None = None) -> DataFrame:
    """Append the changes of the rides table since the last published moment to ``out_dir``.

    Moments are ``step_s`` apart. A change is an insert, an update or a delete of the ride with
    a camera_id and start_time; applied in order, all changes give the rides table. Messages
    have to land in order of received_at: what was published isn't published again. Returns
    all changes so far.
    """
    step = step_s * 1_000_000
    out_dir = out_dir or new_run_dir(spark, "ride_changes")
    published = read_batches(spark, out_dir, RIDE_CHANGES)
    last = published.agg(F.max(F.unix_micros("changed_at"))).first()[0] or 0
    rides = rides_over_time(spark, data_dir, lambda received: F.floor(F.unix_micros(received) / F.lit(step)) + 1)
    values = F.struct("end_time", "riders", "closed_at")
    sides = F.array(F.struct(F.col("since").alias("moment"), values.alias("new"), F.lit(None).alias("old")),
                    F.struct(F.col("until").alias("moment"), F.lit(None).alias("new"), values.alias("old")))
    changes = (rides.select("camera_id", "start_time", F.inline(sides)).where("moment is not null")
               .groupBy("moment", "camera_id", "start_time").agg(F.max("new").alias("new"), F.max("old").alias("old"))
               .where("not (new <=> old)")
               .select(F.timestamp_micros(F.col("moment") * step).alias("changed_at"), "camera_id", "start_time",
                       F.expr("case when old is null then 'insert' when new is null then 'delete' else 'update' end").alias("change"),
                       "new.*"))
    write_batch(changes.where(F.unix_micros("changed_at") > last), out_dir, last // step)
    return read_batches(spark, out_dir, RIDE_CHANGES)
