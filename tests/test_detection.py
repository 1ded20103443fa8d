"""Detectors that keep tables: machines against frame-by-frame models, and jobs whose frames
land late, twice or after a restart."""

from __future__ import annotations

import random
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from keyweave.plans import camera
from keyweave.sources.tables import CAMERA_MESSAGES

START = 1_780_305_600_000     # a Monday at 10:00 UTC, in milliseconds


def rides_one_by_one(frames, need_peaks, need_valleys):
    out, ride, run = [], None, (None, 0, 0, 0, 0)
    for ts, count, status in frames:
        kind, size, riders, first, last = run
        if status != kind:
            if kind == 1 and size >= need_peaks:
                ride = (ride[0] if ride else first, last, (ride[2] if ride else 0) + riders)
            run = (status, 1, count, ts, ts)
        else:
            run = (kind, size + 1, riders + count, first, ts)
        if status != 1 and run[1] == need_valleys:
            out += [(*ride, ts)] if ride else []
            ride = None
    return out


def cycles_one_by_one(frames):
    out, peaks, valleys, people = [], 0, 0, 0
    for ts, count, _ in frames:
        peaks, valleys, people = (peaks + 1, valleys, people + count) if count >= 1 else (peaks, valleys + 1, people)
        if peaks >= 3 and valleys >= 10:
            out.append((ts, people))
            peaks = valleys = people = 0
    return out


def land(spark, folder, frames) -> None:
    """Made-up camera messages: (msg_id, camera, seconds after the start, head count)."""
    rows = [(i, c, f'{{"camera_id": "{c}", "ts": {START + 1000 * s}, "cross_count": {n}}}') for i, c, s, n in frames]
    (spark.createDataFrame(rows, "msg_id long, msg_key string, payload string")
     .selectExpr("msg_id", "1 topic_partition", "timestamp '2026-06-01 10:00:00' received_at", "msg_key", "payload")
     .coalesce(1).write.mode("append").parquet(folder))


def made_up_frames(seed: int, hours: int, per_camera: int):
    """Frames of three cameras with boarding spells; one of them is silent for hours."""
    rng = random.Random(seed)
    out = []
    for c in ("cam-a", "cam-b", "cam-c"):
        second = 0
        for _ in range(per_camera):
            boarding = rng.random() < 0.5
            for _ in range(rng.randrange(2, 14)):
                out.append([c, second, rng.choice([1, 2, 4]) if boarding else 0])
                second += 3
            if rng.random() < 0.05:
                second += rng.randrange(hours * 3600 // 4)
    rng.shuffle(out)
    return [(i, *row) for i, row in enumerate(out)]


def test_timers_for_any_arrival_order(spark, tmp_path):
    """Frames land in four steps in any order of time, with a restart after each. A report is
    taken back when a late frame ends the silence, and none is out before its time."""
    from keyweave.streaming import camera_timers

    rng = random.Random(8)
    frames = [(i, rng.choice(["cam-a", "cam-a", "cam-b"]), rng.randrange(4000) + 50_000 * rng.randrange(4), 1) for i in range(1500)]
    topic = f"{tmp_path}/topic"
    reports, late = set(), False
    for step in range(4):
        land(spark, topic, frames[step::4])
        stream = spark.readStream.schema(CAMERA_MESSAGES).parquet(topic)
        known = camera.frame_ops.camera_frames(spark.read.parquet(topic)).persist()
        found = camera_timers.silence_job(spark, stream, f"{tmp_path}/silences")
        cols = ["camera_id", "last_seen", "reported_at"]
        assert spark_rows(found, cols) == spark_rows(camera.silences_in(known), cols)
        newest = known.agg(F.max("ts")).first()[0]
        assert all(r.reported == (r.reported_at <= newest) for r in found.collect())
        late |= bool(reports - set(found.where("reported").collect()))
        reports = set(found.where("reported").collect())
        found = camera_timers.frame_timer_job(spark, stream, f"{tmp_path}/timers")
        assert spark_rows(found, found.columns) == spark_rows(camera.timers_in(known), found.columns)
        known.unpersist()
    assert late


def test_status_and_window_updates_for_any_arrival_order(spark, tmp_path):
    """Frames land in four steps in any order of time, some of them again with a smaller id. After
    each step, results equal those worked out from all frames so far."""
    from keyweave.operators.windows import periodic_status
    from keyweave.streaming import camera_updates

    rng = random.Random(5)
    frames = [(2000 - i, rng.choice(["cam-a", "cam-a", "cam-b"]), rng.randrange(1500) + 5000 * rng.randrange(4), rng.randrange(9))
              for i in range(1200)]
    topic, seen = f"{tmp_path}/topic", {}
    for step in range(4):
        land(spark, topic, frames[step::4])
        stream = spark.readStream.schema(CAMERA_MESSAGES).parquet(topic)
        known = camera.frame_ops.camera_frames(spark.read.parquet(topic)).persist()
        newest = known.agg(F.max("ts")).first()[0]
        found = camera_updates.status_job(spark, stream, f"{tmp_path}/status")
        want = periodic_status(known, ["camera_id"], "ts", "pass_count", 60_000_000, 300_000_000).where(F.col("tick") <= newest)
        assert spark_rows(found, found.columns) == spark_rows(want, found.columns)
        updates = camera_updates.window_updates_job(spark, stream, f"{tmp_path}/windows")
        found = camera_updates.latest_windows(updates)
        want = (known.groupBy("camera_id", F.window("ts", "10 seconds").start.alias("window_start"))
                .agg(F.count("*").alias("frames"), F.sum("pass_count").alias("riders")))
        assert spark_rows(found, found.columns) == spark_rows(want, found.columns)
        now = {(r.camera_id, r.window_start): r.frames for r in found.collect()}
        assert all(now[w] >= n for w, n in seen.items())
        seen = now
        known.unpersist()
