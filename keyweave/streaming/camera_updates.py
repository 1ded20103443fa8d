"""Results on the camera stream that are out early and follow every new frame.

A camera's frames are kept in state by slots of time, each frame once (the smallest
msg_id wins). When frames arrive or a timer fires, a slot works its results out from its own
frames and puts out those that differ from before. So nothing is read again, a frame may be
late by any time, and a busy camera spreads over as many keys as it has slots. Spark hands
rows to Python one by one, so frames travel and are kept many to a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from keyweave.streaming.camera_timers import US, due_ms, timer_job

RESULT = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("first", T.LongType()),
    T.StructField("second", T.LongType()),
])
# Every slot costs the same few calls, so slots are long: this many windows, or idle times.
WINDOWS_IN_SLOT = 1440
IDLE_TIMES_IN_SLOT = 48
# From a slot, its frames' times in order, their counts and the event time: rows of a time
# and two numbers, and the next time at which there will be more (or None).
Results = Callable[[int, np.ndarray, np.ndarray, int], tuple[np.ndarray, int | None]]


def packed(frames: pd.DataFrame) -> pd.DataFrame:
    """One row for each camera and slot, its ``frames`` as bytes: all times, then all msg_ids, then all counts."""
    frames = frames.sort_values(["camera_id", "slot"], kind="stable")
    camera, slot = frames["camera_id"].to_numpy(), frames["slot"].to_numpy()
    first = np.flatnonzero(np.append(True, (camera[1:] != camera[:-1]) | (slot[1:] != slot[:-1])))
    numbers = frames[["us", "msg_id", "pass_count"]].to_numpy(np.int64).T
    return pd.DataFrame({"camera_id": camera[first], "slot": slot[first],
                         "frames": [part.tobytes() for part in np.split(numbers, first[1:], axis=1)]})


def unpacked(frames: bytes) -> np.ndarray:
    return np.frombuffer(frames, np.int64).reshape(3, -1)


class SlotResults(StatefulProcessor):
    """Puts out a slot's ``results`` as soon as they change."""

    def __init__(self, results: Results):
        self.results = results

    def init(self, handle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("frames", T.StructType([
            T.StructField("frames", T.BinaryType()), T.StructField("told_upto", T.LongType())]))

    def _update(self, key, new: list[bytes], now: int) -> Iterator[pd.DataFrame]:
        """Take in ``new`` frames, as :func:`packed`; return the changed results."""
        kept, told_upto = self.kept.get() or (b"", 0)
        old = unpacked(kept)
        before = set(map(tuple, self.results(key[1], old[0], old[2], told_upto)[0].tolist())) if old.size else set()
        frames = np.concatenate([old, *map(unpacked, new)], axis=1)
        frames = frames[:, np.lexsort(frames[1::-1])]
        frames = frames[:, np.diff(frames[0], prepend=-1) != 0]
        found, look_again = self.results(key[1], frames[0], frames[2], now)
        if look_again is not None:
            self.handle.registerTimer(due_ms(look_again))
        self.kept.update((frames.tobytes(), now))
        changed = np.array([row for row in map(tuple, found.tolist()) if row not in before], np.int64).reshape(-1, 3)
        if len(changed):
            yield pd.DataFrame({"camera_id": key[0], "at__us": changed[:, 0], "first": changed[:, 1], "second": changed[:, 2]})

    def handleInputRows(self, key, rows, timerValues):
        new = [frames for part in rows for frames in part["frames"]]
        yield from self._update(key, new, timerValues.getCurrentWatermarkInMs() * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self._update(key, [], timerValues.getCurrentWatermarkInMs() * 1000)

    def close(self) -> None:
        pass


def slot_job(spark: SparkSession, messages: DataFrame, results: Results, slot_us: int, reach: Callable[[pd.Series], pd.Series],
             job_dir: str, trigger_s: float | None = None) -> DataFrame:
    """Every result ever put out, with its ``batch_id``.

    A frame goes to the slot of its own time and to that of ``reach`` of its time, the
    last moment whose results it can change.
    """
    def slots(frames: pd.DataFrame) -> pd.DataFrame:
        own, last = frames["us"] // slot_us, reach(frames["us"]) // slot_us
        return packed(pd.concat([frames.assign(slot=own), frames.assign(slot=last)[last != own]]))

    return timer_job(spark, messages, slots, "camera_id string, slot bigint, frames binary", ["camera_id", "slot"], SlotResults(results), RESULT, job_dir,
                     ["msg_id", F.col("pass_count").cast("bigint").alias("pass_count")], trigger_s)


def latest(results: DataFrame, at: str, first: str, second: str) -> DataFrame:
    """The last result put out for each camera and time."""
    return results.groupBy("camera_id", F.col("at").alias(at)).agg(
        F.max_by("first", "batch_id").alias(first), F.max_by("second", "batch_id").alias(second))


# --- counts of open windows ---------------------------------------------------------

def windows_of(size: int) -> Results:
    """Start, frames and riders of each window."""
    def count(slot: int, us: np.ndarray, people: np.ndarray, now: int) -> tuple[np.ndarray, None]:
        start, first, frames = np.unique(us // size * size, return_index=True, return_counts=True)
        return np.column_stack([start, frames, np.add.reduceat(people, first)]), None
    return count


def window_updates_job(spark: SparkSession, messages: DataFrame, job_dir: str, size_s: int = 10,
                       trigger_s: float = 1.0) -> DataFrame:
    """Per-camera window counts, put out on a processing-time trigger whenever they change.

    Returns all updates: camera_id, at (the window's start), first (frames), second (riders) and
    batch_id. Frames of a window never decrease.
    """
    size = size_s * US
    return slot_job(spark, messages, windows_of(size), WINDOWS_IN_SLOT * size, lambda us: us, job_dir, trigger_s)


def latest_windows(updates: DataFrame) -> DataFrame:
    """The last counts of every window: camera_id, window_start, frames, riders."""
    return latest(updates, "window_start", "frames", "riders")


# --- a status at every tick ------------------------------------------------------------

def statuses_of(period: int, idle: int, slot_us: int) -> Results:
    """Tick, latest count and frames of the last period, for the ticks that event time has reached."""
    def status(slot: int, us: np.ndarray, people: np.ndarray, now: int) -> tuple[np.ndarray, int | None]:
        ticks = np.arange(-(-slot * slot_us // period) * period, (slot + 1) * slot_us, period)
        seen = np.searchsorted(us, ticks, "right")
        active = (seen > 0) & (us[seen - 1] > ticks - idle)
        rows = np.column_stack([ticks, people[seen - 1], seen - np.searchsorted(us, ticks - period, "right")])[active]
        due = rows[:, 0] <= now
        return rows[due], None if due.all() else int(rows[~due][0, 0])
    return status


def status_job(spark: SparkSession, messages: DataFrame, job_dir: str, period_s: int = 60, idle_s: int = 300) -> DataFrame:
    """A status row for each active camera at every multiple of ``period_s``, by event-time timers.

    Each timer sets its successor, until the camera has been idle for ``idle_s``. A late frame
    corrects the rows that it belongs to. Returns camera_id, tick, last_pass_count and
    frames_last_period, up to the stream's greatest frame time.
    """
    period, idle = period_s * US, idle_s * US
    slot_us = IDLE_TIMES_IN_SLOT * max(idle, period)
    last_tick = lambda us: (us + idle - 1) // period * period
    rows = slot_job(spark, messages, statuses_of(period, idle, slot_us), slot_us, last_tick, job_dir)
    return latest(rows, "tick", "last_pass_count", "frames_last_period").withColumn(
        "last_pass_count", F.col("last_pass_count").cast("int"))
