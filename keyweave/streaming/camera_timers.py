"""Event-time timers on the camera stream that leave no frame out, however late it is.

Spark moves event time by the rows of a stream and drops rows that lie behind it. So the
time travels in rows of its own, one for each part of a micro-batch: the ``clock``. Frames
carry no clock and are never late. A timer that a late frame would have set for a moment
already past takes effect at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from keyweave.functions.parse import validate_camera_messages
from keyweave.session import ship_package, use_rocksdb_state
from keyweave.streaming import jobs

US = 1_000_000
DAY = 86_400 * US


def due_ms(us: int) -> int:
    """The first whole millisecond, as timers are set, at or after a time in microseconds."""
    return -(-int(us) // 1000)


# Frames summarised at a time: about 50 MB.
SUMMARISED = 500_000


def in_large_parts(parts: Iterable[pd.DataFrame], rows: int = SUMMARISED) -> Iterator[pd.DataFrame]:
    """The rows of ``parts``, at least ``rows`` at a time but for the last ones."""
    held, size = [], 0
    for part in parts:
        held, size = [*held, part], size + len(part)
        if size >= rows:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if size:
        yield pd.concat(held, ignore_index=True)


def timer_job(spark: SparkSession, messages: DataFrame, summarise, columns: str, keys: list[str],
              processor: StatefulProcessor, out_schema: T.StructType, job_dir: str,
              frame_columns: Sequence[str | Column] = (), trigger_s: float | None = None) -> DataFrame:
    """Run ``processor`` over the valid frames of a camera stream until the input is used up.

    ``summarise`` turns the frames of a part of a micro-batch (camera_id, ``us``, the time, and any
    ``frame_columns``) into rows with ``columns`` for the processor. With ``trigger_s``, a micro-batch
    starts every so many seconds, and there are no timers. Returns all rows put out, with their
    ``batch_id``.
    """
    use_rocksdb_state(spark)
    ship_package(spark)

    def with_clock(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        latest, rows = 0, None
        for frames in in_large_parts(parts):
            latest, rows = max(latest, frames["us"].max()), summarise(frames)
            yield rows.assign(clock_us=None)
        if rows is not None:
            yield rows.head(1).assign(clock_us=latest)

    frames = validate_camera_messages(messages).where("valid").select(
        "camera_id", F.unix_micros("ts").alias("us"), *frame_columns)
    if trigger_s:
        rows = frames.mapInPandas(lambda parts: map(summarise, in_large_parts(parts)), columns)
    else:
        rows = (frames.mapInPandas(with_clock, f"{columns}, clock_us bigint")
                .withColumn("clock", F.timestamp_micros("clock_us")).withWatermark("clock", "0 seconds")
                .where(F.col("clock").isNull()).drop("clock_us"))
    out = jobs.from_wire(rows.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=jobs.wire_schema(out_schema), outputMode="Append",
        timeMode="None" if trigger_s else "EventTime"), out_schema)
    query = (out.writeStream.outputMode("append")
             .foreachBatch(lambda batch, i: jobs.write_batch(batch, f"{job_dir}/rows", i))
             .option("checkpointLocation", f"{job_dir}/checkpoint"))
    if trigger_s:
        jobs.run_until_idle(query.trigger(processingTime=f"{trigger_s} seconds").start())
    else:
        jobs.run_to_end(query.trigger(availableNow=True).start())
    return spark.read.schema(T.StructType([*out_schema, T.StructField("batch_id", T.LongType())])).parquet(f"{job_dir}/rows")


# --- silences ---------------------------------------------------------------------

def merge_spells(first: np.ndarray, last: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Join spells of frames that lie at most ``gap`` apart."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.flatnonzero(np.append(True, first[1:] - last[:-1] > gap)) if len(first) else np.zeros(0, int)
    return first[new], last[np.append(new[1:], len(first)) - 1] if len(first) else last


SILENCE = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])


class SilenceTimers(StatefulProcessor):
    """Reports a camera once no frame has followed for ``gap_us``.

    State: for each day, the spells in which frames follow each other closely, cut at
    midnight; the event time up to which reports are out, the days with spells, and the one
    timer that is set. Each
    end of a spell is ``waiting`` until its time has come and ``silent`` from then on. A late
    frame may continue a spell: its old end is then ``ended`` and a new one takes its place.
    """

    def __init__(self, gap_us: int):
        self.gap = gap_us

    def init(self, handle) -> None:
        self.handle = handle
        self.spells = handle.getMapState("spells", T.StructType([T.StructField("day", T.LongType())]),
                                         T.StructType([T.StructField("bounds", T.ArrayType(T.LongType()))]))
        self.known = handle.getValueState("known", T.StructType([
            T.StructField("told_upto", T.LongType()), T.StructField("days", T.ArrayType(T.LongType())),
            T.StructField("timer_ms", T.LongType())]))

    def _day(self, day: int) -> np.ndarray:
        """First and last times of the day's spells, one row each."""
        key = (int(day),)
        return np.array(self.spells.getValue(key)[0] if self.spells.containsKey(key) else [], np.int64).reshape(-1, 2)

    def _ends(self, days: Iterable[int], upto: int) -> dict[int, str]:
        """The ends of spells on some days, and whether they are silent at a time."""
        out = {}
        for day in days:
            ends, after = self._day(day)[:, 1], self._day(day + 1)[:1, 0]
            if len(ends) and len(after) and after[0] - ends[-1] <= self.gap:
                ends = ends[:-1]
            out |= {int(e): "silent" if e + self.gap <= upto else "waiting" for e in ends}
        return out

    def _update(self, camera_id: str, first: np.ndarray, last: np.ndarray, now: int) -> pd.DataFrame:
        days = np.unique(first // DAY).tolist()
        told_upto, known_days, timer_ms = self.known.get() if self.known.exists() else (0, [], 0)
        known_days = sorted({*known_days, *days})
        since, today = (told_upto - self.gap) // DAY, now // DAY
        looked_at = {*days, *(d - 1 for d in days), *(d for d in known_days if since <= d <= today)}
        before = self._ends(looked_at, told_upto)
        for day in days:
            old, new = self._day(day), first // DAY == day
            merged = merge_spells(np.append(old[:, 0], first[new]), np.append(old[:, 1], last[new]), self.gap)
            self.spells.updateValue((day,), (np.column_stack(merged).ravel().tolist(),))
        after = self._ends(looked_at, now)
        # The next end to become silent may lie on a later day than those looked at.
        due = next((due_ms(min(w) + self.gap) for d in known_days if d >= (now - self.gap) // DAY and (w := [
            e for e, s in self._ends([d], now).items() if s == "waiting"])), 0)
        if due != timer_ms:
            if timer_ms and timer_ms * 1000 > now:
                self.handle.deleteTimer(timer_ms)
            if due:
                self.handle.registerTimer(due)
        self.known.update((now, known_days, due))
        changed = {e: after.get(e, "ended") for e in before.keys() | after.keys() if before.get(e) != after.get(e)}
        ends = np.array(list(changed), np.int64)
        return pd.DataFrame({"camera_id": camera_id, "last_seen__us": ends, "reported_at__us": ends + self.gap,
                             "status": np.array(list(changed.values()), object)})

    def handleInputRows(self, key, rows, timerValues):
        spells = pd.concat(list(rows), ignore_index=True)
        yield self._update(key[0], spells["first"].to_numpy().astype(np.int64), spells["last"].to_numpy().astype(np.int64),
                           timerValues.getCurrentWatermarkInMs() * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        nothing = np.zeros(0, np.int64)
        yield self._update(key[0], nothing, nothing, timerValues.getCurrentWatermarkInMs() * 1000)

    def close(self) -> None:
        pass


def silence_job(spark: SparkSession, messages: DataFrame, job_dir: str, gap_s: int = 10) -> DataFrame:
    """Report silent cameras on a stream: camera_id, last_seen, reported_at and whether the report is out.

    Frames are joined to spells where they are read, so that a busy camera's timers handle few
    rows. Reports that late frames have disproved are left out. ``reported`` is false where the
    stream has not yet come ``gap_s`` past the last frame.
    """
    gap = gap_s * US

    def spells(frames: pd.DataFrame) -> pd.DataFrame:
        frames = frames.sort_values(["camera_id", "us"], kind="stable")
        us, day = frames["us"], frames["us"] // DAY
        same = (frames["camera_id"] == frames["camera_id"].shift()) & (us.diff() <= gap) & (day == day.shift())
        return us.groupby([frames["camera_id"], (~same).cumsum()], sort=False).agg(["min", "max"]).reset_index(level=0) \
            .set_axis(["camera_id", "first", "last"], axis=1)

    rows = timer_job(spark, messages, spells, "camera_id string, first bigint, last bigint", ["camera_id"],
                     SilenceTimers(gap), SILENCE, job_dir)
    return (rows.groupBy("camera_id", "last_seen", "reported_at").agg(F.max_by("status", "batch_id").alias("status"))
            .where("status != 'ended'").select("camera_id", "last_seen", "reported_at", (F.col("status") == "silent").alias("reported")))


# --- a timer for every frame ---------------------------------------------------------

FRAME_MARKER = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("at", T.TimestampType()),
])
SLOT = 600 * US      # a camera's timers are kept apart by ten minutes of frame time


class FrameTimers(StatefulProcessor):
    """Passes frames on, and puts out a marker for each once event time is ``delay_us`` past it."""

    def __init__(self, delay_us: int):
        self.delay = delay_us

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", T.StructType([T.StructField("us", T.ArrayType(T.LongType()))]))

    def _markers(self, camera_id: str, new: np.ndarray, now: int) -> pd.DataFrame:
        old = np.array(self.waiting.get()[0] if self.waiting.exists() else [], np.int64)
        us = np.union1d(old, new)
        due = us + self.delay <= now
        if not due.all():
            self.waiting.update((us[~due].tolist(),))
            self.handle.registerTimer(due_ms(us[~due][0] + self.delay))
        elif len(old):
            self.waiting.clear()
        return pd.DataFrame({"camera_id": camera_id, "ts__us": np.append(new, us[due]),
                             "kind": np.repeat(np.array(["frame", "timer"], object), [len(new), due.sum()]),
                             "at__us": np.append(new, us[due] + self.delay)})

    def handleInputRows(self, key, rows, timerValues):
        new = np.unique(np.concatenate([r["us"].to_numpy() for r in rows]).astype(np.int64))
        yield self._markers(key[0], new, timerValues.getCurrentWatermarkInMs() * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield self._markers(key[0], np.zeros(0, np.int64), timerValues.getCurrentWatermarkInMs() * 1000)

    def close(self) -> None:
        pass


def frame_timer_job(spark: SparkSession, messages: DataFrame, job_dir: str, delay_s: int = 5) -> DataFrame:
    """Each frame passed on, with a marker ``delay_s`` later once the stream has got there.

    Frames that arrive again are passed on again, as on any stream that remembers no history;
    the returned table (camera_id, ts, kind, at) has each row once.
    """
    slots = lambda frames: frames.assign(slot=frames["us"] // SLOT)
    rows = timer_job(spark, messages, slots, "camera_id string, us bigint, slot bigint", ["camera_id", "slot"],
                     FrameTimers(delay_s * US), FRAME_MARKER, job_dir)
    return rows.drop("batch_id").distinct()
