"""Operator tests on small rows built here, with tiny chunk widths so that
every key crosses many chunks, against plain sequential models."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, duck_rows, spark_rows
from keyweave.operators.detectors import burst_counts, departures, first_per_window, streak_alerts
from keyweave.operators.scan import last_n, millis_chunk, number_chunk
from keyweave.operators.sequences import (expiring_totals, next_value, previous_value,
                                          running_totals, sessions)
from keyweave.operators.windows import fill_empty_windows
from keyweave.plans import sensors, sensors_sql, text, text_sql

EPOCH = dt.datetime(2026, 6, 1)
SECOND = 1_000_000


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


# --- sequential models ----------------------------------------------------------

def model_streaks(rows, n=5, threshold=50):
    """rows: (key, order, temp) -> set of (key, order) where the counter fires."""
    out, count = set(), {}
    for key, order, temp in sorted(rows, key=lambda r: r[1]):
        c = count.get(key, 0)
        c = c + 1 if temp is not None and temp > threshold else 0
        if c == n:
            out.add((key, order))
            c = 0
        count[key] = c
    return out


def model_cycles(counts, threshold=1, need_p=3, need_v=10):
    """counts in order -> list of (closing index, people)."""
    p = v = people = 0
    out = []
    for i, c in enumerate(counts):
        if c >= threshold:
            p, people = p + 1, people + c
        else:
            v += 1
        if p >= need_p and v >= need_v:
            out.append((i, people))
            p = v = people = 0
    return out


def model_rides(counts, threshold=1, need_p=3, need_v=10):
    """counts in order -> list of (first index, last index, riders, closing index)."""
    runs = []
    for i, c in enumerate(counts):
        cls = c >= threshold
        if runs and runs[-1][0] == cls:
            runs[-1][2] = i
            runs[-1][3] += c
        else:
            runs.append([cls, i, i, c])
    out, quals = [], []
    for cls, a, b, riders in runs:
        length = b - a + 1
        if cls and length >= need_p:
            quals.append((a, b, riders))
        if not cls and length >= need_v:
            if quals:
                out.append((quals[0][0], quals[-1][1], sum(q[2] for q in quals), a + need_v - 1))
            quals = []
    return out


# --- prefix scans across many chunks -------------------------------------------

@pytest.mark.parametrize("seed", [1, 2, 3])
def test_streaks_and_scans_match_models(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.choice("abc"), i, rnd.choice([45, 51, 52, 60, 50, 51, 55])) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "key string, line_no long, temperature int")
    chunk = number_chunk(F.col("line_no"), 7)
    got = {(r.key, r.line_no) for r in
           streak_alerts(df, ["key"], ["line_no"], chunk, F.col("temperature") > 50).collect()}
    assert got == model_streaks(rows)

    totals = {r.line_no: (r.n, r.total) for r in
              running_totals(df, ["key"], ["line_no"], chunk, "temperature").collect()}
    prev = {r.line_no: r.prev for r in
            previous_value(df, ["key"], ["line_no"], chunk, "temperature", "prev").collect()}
    nxt = {r.line_no: r.nxt for r in
           next_value(df, ["key"], ["line_no"], chunk, "temperature", "nxt").collect()}
    recent = {r.line_no: r.recent for r in
              last_n(df, ["key"], ["line_no"], chunk, "temperature", 5, "recent").collect()}
    for key in "abc":
        seq = [(o, t) for k, o, t in rows if k == key]
        for i, (o, t) in enumerate(seq):
            assert totals[o] == (i + 1, sum(x for _, x in seq[:i + 1]))
            assert prev[o] == (seq[i - 1][1] if i else None)
            assert nxt[o] == (seq[i + 1][1] if i + 1 < len(seq) else None)
            assert list(recent[o]) == [x for _, x in seq[max(0, i - 4):i + 1]]


def test_expiring_totals_and_sessions_across_chunks(spark):
    rnd = random.Random(7)
    t, rows = 0.0, []
    for i in range(300):
        t += rnd.choice([1, 2, 3, 10, 11, 30])
        rows.append(("s", i, at(t), rnd.randint(30, 60)))
    df = spark.createDataFrame(rows, "key string, line_no long, read_at timestamp, temperature int")
    chunk = F.floor(F.unix_micros("read_at") / F.lit(17 * SECOND))
    got = {r.line_no: (r.segment_start, r.n, r.total) for r in
           expiring_totals(df, ["key"], ["read_at", "line_no"], chunk, "read_at", "temperature",
                           10 * SECOND).collect()}
    start, n, total, last = None, 0, 0, None
    for _, i, ts, temp in rows:
        if last is None or (ts - last).total_seconds() > 10:
            start, n, total = ts, 0, 0
        n, total, last = n + 1, total + temp, ts
        assert got[i] == (start, n, total)
    sess = {r.line_no: r.session_start for r in
            sessions(df.select("key", "line_no", F.col("read_at").alias("ts")), ["key"], "ts",
                     millis_chunk(F.col("ts"), 17_000), 10 * SECOND).collect()}
    assert {i: got[i][0] for i in got} == sess


def model_runs(counts, threshold):
    """counts in order, each (second, count) -> rows of class_runs for one camera."""
    out = []
    for second, count in counts:
        status = 1 if count >= threshold else -1
        if not out or out[-1][2] != status:
            out.append([at(second), at(second), status, 0, 0, count])
        out[-1][1], out[-1][3:] = at(second), [out[-1][3] + 1, out[-1][4] + count, count]
    return out


RUN_COLUMNS = ["run_start", "run_end", "status", "run_len", "run_riders", "last_count"]


def test_board_reads_frames_once(spark, data_root, tmp_path):
    from keyweave.plans import camera
    from keyweave.plans.ride_reports import board_of

    data_dir = f"{data_root}/sf0.001"
    camera.frames(spark, data_dir).write.parquet(f"{tmp_path}/frames")
    board = board_of(spark.read.parquet(f"{tmp_path}/frames"), spark, data_dir)
    assert board.count() > 0
    assert not [f for f in board.inputFiles() if str(tmp_path) in f]


def test_chunked_line_scans_match_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    con = duck(data_dir)
    cases = [
        (sensors.alerts(spark, data_dir, line_chunk=64), sensors_sql.STREAK_ALERTS,
         ["sensor_id", "line_no", "read_at", "streak"]),
        (sensors.running_average(spark, data_dir, line_chunk=64), sensors_sql.RUNNING_SENSOR_AVG,
         ["line_no", "sensor_id", "n", "total"]),
        (sensors.recent_readings(spark, data_dir, line_chunk=64), sensors_sql.LAST_N_READINGS,
         ["line_no", "sensor_id", "recent"]),
        (sensors.overheat_episodes(spark, data_dir, line_chunk=64), sensors_sql.OVERHEAT_EPISODES,
         ["sensor_id", "first_line_no", "last_line_no", "readings", "max_temp"]),
        (sensors.deltas(spark, data_dir, line_chunk=64), sensors_sql.READING_DELTAS,
         ["line_no", "prev_temperature", "delta"]),
        (text.running_lines(spark, data_dir, line_chunk=50), text_sql.RUNNING_LINE_COUNT,
         ["line_id", "running_count"]),
    ]
    for df, sql, cols in cases:
        got, want = spark_rows(df, cols), duck_rows(con, sql, cols)
        assert got == want, diff(got, want)


# --- worked examples -----------------------------------------------------------

def test_sensor_alert_example(spark):
    # Made-up readings of two sensors in turn: one breaches ten times with a pause after
    # the sixth, the other never five times in a row.
    hot = [51, 90, 51, 70, 51, 60, 50, 51, 52, 53, 54]
    mild = [51, 51, 51, 51, 50, 51, 51, 51, 51, 0, 51]
    rows = [(name, 2 * i + k, t) for i, pair in enumerate(zip(hot, mild)) for k, (name, t) in enumerate(zip(("a", "b"), pair))]
    df = spark.createDataFrame(rows, "sensor_id string, line_no long, temperature int")
    got = {(r.sensor_id, r.line_no) for r in
           streak_alerts(df, ["sensor_id"], ["line_no"], number_chunk(F.col("line_no"), 4),
                         F.col("temperature") > 50).collect()}
    assert got == {("a", 8)}


def test_sensor_line_parser_edges(spark):
    from keyweave.functions.parse import parse_sensor_lines

    # Made-up lines covering the accepted and rejected shapes.
    lines = ["s,45", "s,+45", "s,45,x", "s, 45", "s,45.0", "s,", "s", "", "s,45\r",
             "﻿s,51", "s,99999999999", "sensor_id,temperature", "s;45", "s,-3"]
    df = spark.createDataFrame([(i, at(0), at(0), "g", v) for i, v in enumerate(lines)],
                               "line_no long, landed_at timestamp, read_at timestamp, gateway string, line string")
    got = {r.line_no: (r.sensor_id, r.temperature, r.valid) for r in parse_sensor_lines(df).collect()}
    assert [got[i] for i in range(3)] == [("s", 45, True)] * 3
    assert all(got[i] == (None, None, False) for i in (3, 4, 5, 6, 7, 8, 10, 11, 12))
    assert got[9] == ("﻿s", 51, True)
    assert got[13] == ("s", -3, True)


def test_time_boundary_examples(spark):
    breaches = [0, 5, 10, 20, 29, 30, 70]
    df = spark.createDataFrame([("k", i, at(t), 60) for i, t in enumerate(breaches)],
                               "sensor_id string, line_no long, read_at timestamp, temperature int")
    first = first_per_window(df, ["sensor_id"], "read_at", 30 * SECOND, ["read_at", "line_no"])
    assert sorted(r.read_at for r in first.collect()) == [at(0), at(30), at(70)]

    counts = {r.read_at: r.n for r in burst_counts(df, ["sensor_id"], "read_at", 30 * SECOND, "n").collect()}
    assert sorted(t for t, n in counts.items() if n >= 5) == [at(29), at(30)]

    people = [(0, 2), (3, 2), (6, 1), (9, 1), (10, 2), (30, 6), (50, 5)]
    fr = spark.createDataFrame([("c", at(t), p) for t, p in people], "camera_id string, ts timestamp, pass_count int")
    deps = sorted(r.ts for r in departures(fr, ["camera_id"], "ts", "pass_count").collect())
    assert deps == [at(9), at(30)]

    silent = spark.createDataFrame([("c", at(t)) for t in (0, 4, 20)], "camera_id string, ts timestamp")
    nxt = next_value(silent, ["camera_id"], ["ts"], millis_chunk(F.col("ts"), 5_000), "ts", "nx").collect()
    reports = sorted(r.ts for r in nxt if r.nx is None or (r.nx - r.ts).total_seconds() > 10)
    assert [t + dt.timedelta(seconds=10) for t in reports] == [at(14), at(30)]

    two = spark.createDataFrame([("c", at(1), 1), ("c", at(25), 1)], "camera_id string, ts timestamp, pass_count int")
    filled = sorted((r.window_start, r.frames) for r in fill_empty_windows(
        two, ["camera_id"], "ts", 10 * SECOND, 300 * SECOND, {"frames": F.count(F.lit(1))}).collect())
    assert filled == [(at(0), 1), (at(10), 0), (at(20), 1)]


def test_repairs_known_sender_faults(spark):
    """The payloads are made up for this test."""
    from keyweave.operators.frames import repaired_frames, topic_messages

    payloads = [
        '{"camera_id": "c1", "ts": 1780000000000, "cross_count": 1}',
        '{"camera_id": " C1", "ts": 1780000000, "cross_count": "2"}',       # c1 has this frame already
        '{"camera_id": "C1 ", "ts": 1780000001, "cross_count": "03"}',      # all three faults
        '{"camera_id": "c1", "ts": 1780000001000, "cross_count": "4"}',     # same frame, greater id
        '{"camera_id": "TWIN", "ts": 1780000002000, "cross_count": 5}',     # two registered ids fit
        '{"camera_id": "c1", "ts": 1780000003000, "cross_count": "-6"}',    # not digits
        '{"camera_id": "c1", "ts": 1780000004000, "cross_count": "99999999999"}',
        None, "", "[]"]
    rows = [(b"k", None if p is None else p.encode(), 0, i, at(i)) for i, p in enumerate(payloads)]
    topic = spark.createDataFrame(rows, "key binary, value binary, partition int, offset long, timestamp timestamp")
    cameras = spark.createDataFrame([("c1",), ("c1",), ("twin",), ("Twin",)], "camera_id string")
    got = repaired_frames(topic_messages(topic), cameras).selectExpr(
        "camera_id", "unix_millis(ts)", "pass_count", "msg_id", "faults").collect()
    assert [tuple(r) for r in got] == [("c1", 1780000001000, 3, 2, 3)]


def test_incidents_across_chunks(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    cols = ["gateway", "started_at", "ended_at", "sensors", "episodes", "max_temp"]
    got = spark_rows(sensors.overheat_incidents(spark, data_dir, read_chunk_us=60 * SECOND), cols)
    assert got and got == duck_rows(duck(data_dir), sensors_sql.OVERHEAT_INCIDENTS, cols)
