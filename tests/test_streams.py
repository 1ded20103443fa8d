"""Streaming jobs run to completion on the smallest scale and compared with
the reference SQL of the batch definition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, duck_rows, spark_rows
from keyweave.plans import camera_sql, sensors_sql, streams, text_sql

CASES = {
    "camera_ingest": (streams.camera_ingest, camera_sql.CAMERA_FRAMES,
                      ["camera_id", "ts", "pass_count", "msg_id", "received_at"]),
    "sensor_alerts": (streams.sensor_alert_stream, sensors_sql.SENSOR_ALERT_JOB,
                      ["sensor_id", "line_no", "read_at", "streak", "message"]),
    "streak_reseed": (streams.streak_reseed, sensors_sql.STREAK_ALERTS,
                      ["sensor_id", "line_no", "read_at", "streak"]),
    "word_count": (streams.word_count_stream, text_sql.WORD_COUNT_WINDOW_JOB,
                   ["window_start", "window_end", "word", "count"]),
    "tokens": (streams.token_stream, text_sql.TOKEN_STREAM_JOB, ["line_id", "position", "token"]),
    "pairs": (streams.word_pair_stream, text_sql.WORD_PAIR_STREAM_JOB,
              ["line_id", "position", "key", "count"]),
    "feed_replay": (streams.text_feed_replay, text_sql.TEXT_LINES,
                    ["line_id", "received_at", "client_id", "value"]),
    "frame_timers": (streams.frame_timer_stream, camera_sql.FRAME_EVENT_TIMER,
                     ["camera_id", "ts", "kind", "at"]),
    "inactivity": (streams.inactivity_stream, camera_sql.CAMERA_INACTIVITY,
                   ["camera_id", "last_seen", "reported_at"]),
    "departures": (streams.departure_stream, camera_sql.RIDE_DEPARTURE_JOB,
                   ["camera_id", "departed_at", "people"]),
    "cycles": (streams.cycle_stream, camera_sql.RIDE_CYCLES_CODED_JOB, ["camera_id", "closed_at", "people"]),
    "profile_rides": (streams.ride_stream, camera_sql.CAMERA_RIDE_JOB,
                      ["camera_id", "start_time", "end_time", "riders", "closed_at"]),
    "read_time_streaks": (streams.read_time_streak_stream, sensors_sql.STREAK_ALERTS_EVENT_ORDER,
                          ["sensor_id", "line_no", "read_at", "streak"]),
    "word_timers": (streams.word_timer_stream, text_sql.WORD_TIMER_JOB,
                    ["line_id", "position", "kind", "word", "at", "count"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch_definition(spark, data_root, name):
    fn, sql, cols = CASES[name]
    data_dir = f"{data_root}/sf0.001"
    got, want = spark_rows(fn(spark, data_dir), cols), duck_rows(duck(data_dir), sql, cols)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("cut", [1, 700, 1500])
def test_reseed_for_any_cut(spark, data_root, cut):
    data_dir = f"{data_root}/sf0.001"
    cols = ["sensor_id", "line_no", "read_at", "streak"]
    got = spark_rows(streams.streak_reseed(spark, data_dir, cut), cols)
    assert got == duck_rows(duck(data_dir), sensors_sql.STREAK_ALERTS, cols)


def test_keyed_pass_through_keeps_words_together(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    df = streams.keyed_pass_through_stream(spark, data_dir)
    assert df.groupBy("word").agg(F.countDistinct("part").alias("p")).where("p > 1").count() == 0
    got = spark_rows(df.withColumnRenamed("word", "key"), ["line_id", "position", "key", "count"])
    assert got == duck_rows(duck(data_dir), text_sql.WORD_PAIR_STREAM_JOB,
                            ["line_id", "position", "key", "count"])


def test_detectors_resume_and_place_late_frames(spark, data_root, tmp_path):
    """Messages land in two parts, in no order of time, with a stop in between. One
    frame comes with two counts; the smaller msg_id lands last and wins."""
    import shutil

    from keyweave.sources.tables import read_table

    source, folder = f"{data_root}/sf0.001", str(tmp_path / "data")
    messages = read_table(spark, source, "camera_messages")
    payload = '{"camera_id": "cam-twice", "ts": 1780305528027, "cross_count": %d}'
    twice = messages.limit(1).select(
        F.explode(F.array(*[F.struct(F.lit(i).cast("long").alias("msg_id"), F.lit(payload % n).alias("payload"))
                            for i, n in ((-2, 9), (-1, 1))])).alias("m"), "topic_partition", "received_at", "msg_key"
    ).select("m.msg_id", "topic_partition", "received_at", "msg_key", "m.payload")
    messages = messages.unionByName(twice)
    late = (F.pmod(F.xxhash64("msg_id"), F.lit(2)) == 0) & (F.col("msg_id") >= 0) | (F.col("msg_id") == -2)
    jobs = {"departed": (streams.departure_stream, camera_sql.RIDE_DEPARTURE_JOB, ["camera_id", "departed_at", "people"]),
            "rides": (streams.ride_stream, camera_sql.CAMERA_RIDE_JOB, ["camera_id", "start_time", "end_time", "riders"]),
            "silent": (streams.inactivity_stream, camera_sql.CAMERA_INACTIVITY, ["camera_id", "last_seen", "reported_at"])}
    for part in (~late, late):
        part_rows = messages.where(part)
        part_rows.write.mode("append").parquet(f"{folder}/camera_messages.parquet")
        for name in ("cameras", "ride_profiles", "profile_hours"):
            shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
        found = {name: spark_rows(run(spark, folder, job_dir=str(tmp_path / name)), cols)
                 for name, (run, _, cols) in jobs.items()}
    con = duck(source)
    con.execute(f"CREATE OR REPLACE VIEW camera_messages AS SELECT * FROM read_parquet('{folder}/camera_messages.parquet/*.parquet')")
    for name, (_, sql, cols) in jobs.items():
        want = duck_rows(con, sql, cols)
        assert found[name] == want, diff(found[name], want)
    assert [r[2] for r in found["departed"] if r[0] == "cam-twice"] == [9]


def test_word_count_goes_on_after_it_has_finished(spark, tmp_path):
    """Three runs on one checkpoint: the first finds no input, the second stops inside
    a window, and the third adds to that window and opens another."""
    from keyweave.sources.tables import TEXT_LINES
    from keyweave.streaming import jobs

    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    line = ("id line_id", "timestamp_seconds(1780305600 + id div 10) received_at", "'c' client_id", "'one two one' value")
    found = []
    for first, last in ((0, 0), (0, 150), (150, 250)):
        spark.range(first, last).selectExpr(*line).write.mode("append").parquet(feed)
        jobs.word_count_window_job(spark, spark.readStream.schema(TEXT_LINES).parquet(feed), out, str(tmp_path / "checkpoint"))
        rows = jobs.word_counts(spark, out).where("word = 'one'").orderBy("window_start").collect()
        found.append([r["count"] for r in rows])
    assert found == [[], [200, 100], [200, 200, 100]]


def test_frames_behind_the_watermark_are_dropped(spark, tmp_path):
    """Two runs on one checkpoint. The second brings a frame for the window left open,
    and one for a window that the watermark has passed."""
    from keyweave.sources.tables import CAMERA_MESSAGES
    from keyweave.streaming import jobs

    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    payload = '{"camera_id": "cam-1", "ts": %d, "cross_count": 2}'
    for seconds in ([0, 1, 200], [2, 201]):
        spark.createDataFrame([(s, payload % (1780305600000 + 1000 * s)) for s in seconds], "msg_id long, payload string") \
            .selectExpr("msg_id", "1 topic_partition", "timestamp '2026-06-01 10:00:00' received_at", "'cam-1' msg_key",
                        "payload").write.mode("append").parquet(topic)
        jobs.late_frame_drop_job(spark, spark.readStream.schema(CAMERA_MESSAGES).parquet(topic), out,
                                 str(tmp_path / "checkpoint"))
    found = jobs.window_counts(spark, out).orderBy("window_start").collect()
    assert [(r["frames"], r["riders"]) for r in found] == [(2, 4), (2, 4)]
    assert spark.read.parquet(f"{out}/dropped").agg(F.sum("dropped")).first()[0] == 1


def test_dropped_frames_of_every_batch_are_counted(spark, tmp_path):
    """More batches than Spark remembers: each frame but the first is behind the watermark."""
    from keyweave.sources.tables import CAMERA_MESSAGES
    from keyweave.streaming import jobs

    spark.createDataFrame([(i, f'{{"camera_id": "cam-1", "ts": {1780305600000 - 1000000 * i}, "cross_count": 2}}')
                           for i in range(9)], "msg_id long, payload string") \
        .selectExpr("msg_id", "1 topic_partition", "timestamp '2026-06-01 10:00:00' received_at", "'cam-1' msg_key",
                    "payload").repartitionByRange(9, "msg_id").sortWithinPartitions("msg_id").write.parquet(f"{tmp_path}/topic")
    topic = spark.readStream.schema(CAMERA_MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/topic")
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        jobs.late_frame_drop_job(spark, topic, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    found = spark.read.parquet(f"{tmp_path}/out/dropped")
    frames = jobs.window_counts(spark, f"{tmp_path}/out").agg(F.sum("frames")).first()[0]
    assert found.count() >= 9 and found.agg(F.sum("dropped")).first()[0] + frames == 9


def test_early_updates_let_the_smallest_id_win(spark, tmp_path):
    """A frame arrives again in a second run with a smaller id and another count."""
    from keyweave.sources.tables import CAMERA_MESSAGES
    from keyweave.streaming import camera_updates

    topic = str(tmp_path / "topic")
    payload = '{"camera_id": "cam-1", "ts": %d, "cross_count": %d}'
    for messages in ([(5, 0, 1), (6, 1, 1), (7, 60, 1)], [(2, 0, 9), (8, 2, 1)], [(9, 3, -1)]):
        spark.createDataFrame([(i, payload % (1780305600000 + 1000 * s, n)) for i, s, n in messages],
                              "msg_id long, payload string") \
            .selectExpr("msg_id", "1 topic_partition", "timestamp '2026-06-01 10:00:00' received_at", "'cam-1' msg_key",
                        "payload").write.mode("append").parquet(topic)
        updates = camera_updates.window_updates_job(spark, spark.readStream.schema(CAMERA_MESSAGES).parquet(topic),
                                                    str(tmp_path / "job"))
    found = camera_updates.latest_windows(updates).orderBy("window_start").collect()
    assert [(r["frames"], r["riders"]) for r in found] == [(3, 11), (1, 1)]
    assert updates.count() == 3


class KeptState:
    """The state of one key: a list, and the timers set for it."""

    def __init__(self):
        self.values, self.timers = [], []

    def getListState(self, name, schema):
        return self

    def getCurrentWatermarkInMs(self):
        return self.now

    def registerTimer(self, ms):
        self.timers.append(ms)

    def appendValue(self, value):
        self.values.append(value)

    def put(self, values):
        self.values = list(values)

    def get(self):
        return iter(self.values)

    def clear(self):
        self.values = []


def test_token_timers_are_kept_many_to_an_element():
    import numpy as np
    import pandas as pd

    from keyweave.streaming.timers import TokenTimers

    state, timers = KeptState(), TokenTimers(5, "timer")
    timers.init(state)
    words = [np.array(w, object) for w in (["a", "b"], [], ["a"])] * 1000
    lines = pd.DataFrame({"line_id": range(3000), "event_us": [i * 1000 for i in range(3000)], "words": words})
    tokens = pd.concat(timers.handleInputRows((0,), iter([lines]), state))
    assert tokens["word"].tolist() == ["a", "b", "a"] * 1000 and tokens["position"].tolist() == [1, 2, 1] * 1000
    assert len(state.values) == 1 and state.timers == [5000]
    found = []
    for state.now in (5003, 9000):
        found.append(pd.concat(timers.handleExpiredTimer((0,), state, None)))
    assert found[0][["line_id", "position", "at__us"]].values.tolist() == [
        [0, 1, 5_000_000], [0, 2, 5_000_000], [2, 1, 5_002_000], [3, 1, 5_003_000], [3, 2, 5_003_000]]
    assert state.timers == [5000, 5005] and len(pd.concat(found)) == 3000 and not state.values


def hour_of_frames(spark, monkeypatch, job):
    """The rows in which ``job`` hands an hour of one camera's frames to its state."""
    import pandas as pd

    from keyweave.streaming import camera_updates

    steps = []
    results = spark.createDataFrame([], "camera_id string, at timestamp, first long, second long, batch_id long")
    monkeypatch.setattr(camera_updates, "timer_job", lambda spark, messages, slots, *rest: steps.append(slots) or results)
    job(spark, None, "")
    seconds = range(1780308000, 1780311600)
    return steps[0](pd.DataFrame({"camera_id": "cam-1", "us": [s * 1_000_000 for s in seconds], "msg_id": seconds, "pass_count": 1}))


def test_statuses_take_an_hour_of_frames_in_one_row(spark, monkeypatch):
    from keyweave.streaming import camera_updates

    rows = hour_of_frames(spark, monkeypatch, camera_updates.status_job)
    assert len(rows) == 1 and camera_updates.unpacked(rows["frames"][0]).shape == (3, 3600)


def test_window_updates_take_an_hour_of_frames_in_one_row(spark, monkeypatch):
    from keyweave.streaming import camera_updates

    assert len(hour_of_frames(spark, monkeypatch, camera_updates.window_updates_job)) == 1


def test_waiting_has_no_limit_but_a_given_one(spark):
    from keyweave.streaming.jobs import run_to_end

    rate = lambda: spark.readStream.format("rate").load().writeStream.format("noop").start()
    with pytest.raises(TimeoutError):
        run_to_end(rate(), timeout_s=1)


def test_lateness_of_frames_sent_in_seconds(spark, tmp_path):
    from keyweave.plans import camera

    rows = spark.range(6000).selectExpr(
        "id msg_id", "1 topic_partition", "timestamp '2026-06-01 10:00:00' received_at", "'cam-1' msg_key",
        """concat('{"camera_id": "cam-1", "ts": ', 1780305528 + id, ', "cross_count": 1}') payload""")
    rows.write.parquet(str(tmp_path / "camera_messages.parquet"))
    found = camera.lateness(spark, str(tmp_path)).collect()
    assert sum(r["frames"] for r in found) == 6000 and all(r["mean_delay_s"] > 1.7e9 for r in found)


def test_ingest_quarantine_matches_reference(spark, data_root):
    from keyweave.session import new_run_dir
    from keyweave.sources.tables import read_table_stream
    from keyweave.streaming import jobs

    data_dir = f"{data_root}/odd"
    run = new_run_dir(spark, "ingest_test")
    jobs.camera_ingest_job(spark, read_table_stream(spark, data_dir, "camera_messages"),
                           f"{run}/out", f"{run}/checkpoint")
    cols = ["msg_id", "msg_key", "received_at", "payload"]
    got = spark_rows(jobs.camera_rejects_table(spark, f"{run}/out"), cols)
    assert got == duck_rows(duck(data_dir), camera_sql.CAMERA_REJECTS, cols)
    frames = spark_rows(jobs.frames_table(spark, f"{run}/out"),
                        ["camera_id", "ts", "pass_count", "msg_id", "received_at"])
    assert frames == duck_rows(duck(data_dir), camera_sql.CAMERA_FRAMES,
                               ["camera_id", "ts", "pass_count", "msg_id", "received_at"])


def test_ingest_keeps_raw_messages_of_rejects_only(spark, tmp_path, monkeypatch):
    from keyweave.sources.tables import CAMERA_MESSAGES
    from keyweave.streaming import jobs

    payloads = ['{"camera_id": "cam-1", "ts": 1780305600000, "cross_count": 2}', "no JSON"]
    spark.createDataFrame(list(enumerate(payloads)), "msg_id long, payload string").selectExpr(
        "msg_id", "1 topic_partition", "timestamp '2026-06-01 10:00:00' received_at", "'cam-1' msg_key", "payload") \
        .write.parquet(f"{tmp_path}/topic")
    raw, dedupe = [], jobs.dedupe_frames
    monkeypatch.setattr(jobs, "dedupe_frames", lambda valid: raw.append(valid.select("msg_key", "payload").collect()) or dedupe(valid))
    jobs.camera_ingest_job(spark, spark.readStream.schema(CAMERA_MESSAGES).parquet(f"{tmp_path}/topic"),
                           f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert raw == [[(None, None)]]
    assert [(r.msg_key, r.payload) for r in jobs.camera_rejects_table(spark, f"{tmp_path}/out").collect()] == [("cam-1", "no JSON")]


def board_stream(spark, data_dir):
    from keyweave.plans.ride_reports import board_of
    from keyweave.session import new_run_dir
    from keyweave.sources.tables import read_table_stream
    from keyweave.streaming import jobs

    topic = read_table_stream(spark, data_dir, "camera_messages").selectExpr(
        "cast(msg_key as binary) key", "cast(payload as binary) value", "topic_partition partition", "msg_id offset", "received_at timestamp")
    run = new_run_dir(spark, "board")
    jobs.ride_board_job(spark, topic, lambda frames: board_of(frames, spark, data_dir), f"{run}/out", f"{run}/checkpoint")


FRAME_JOBS = {"rides": streams.ride_stream, "board": board_stream, "cycles": streams.cycle_stream, "departures": streams.departure_stream}


@pytest.mark.parametrize("name", sorted(FRAME_JOBS))
def test_frame_jobs_keep_no_raw_messages_of_frames(spark, data_root, monkeypatch, name):
    from keyweave.streaming import jobs

    raw, dedupe = [], jobs.dedupe_frames

    def look(frames):
        if "payload" in frames.columns:
            raw.append(frames.where("payload is not null or msg_key is not null").count())
        return dedupe(frames)

    monkeypatch.setattr(jobs, "dedupe_frames", look)
    FRAME_JOBS[name](spark, f"{data_root}/sf0.001")
    assert raw == [0]


def test_frames_at_hand_are_not_read_again(spark, tmp_path):
    from keyweave.streaming import jobs

    def batch(i, *rows):
        frames = spark.createDataFrame(rows, "camera_id string, second long, pass_count int, msg_id long").selectExpr(
            "camera_id", "timestamp_seconds(second) ts", "pass_count", "msg_id", "timestamp_seconds(second) received_at")
        jobs.write_batch(frames.selectExpr("*", "0L part"), f"{tmp_path}/frames", i, parts=["part"])
        return frames

    batch(0, ("a", 1, 4, 10), ("a", 2, 5, 11))
    new = batch(1, ("a", 2, 6, 9), ("a", 3, 7, 12), ("a", 3, 7, 12))
    table = jobs.frames_table(spark, str(tmp_path), new, 1)
    assert sorted(r.pass_count for r in table.collect()) == [4, 6, 7]
    assert sorted(r.pass_count for r in jobs.frames_table(spark, str(tmp_path)).collect()) == [4, 6, 7]
    read = table._jdf.queryExecution().executedPlan().toString()
    assert "isnotnull(batch_id" in read and "NOT (batch_id" in read.split("PartitionFilters: [")[1].split("]")[0]


def test_streams_do_not_depend_on_session_zone(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        cols = ["camera_id", "closed_at", "people"]
        got = spark_rows(streams.cycle_stream(spark, data_dir), cols)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == duck_rows(duck(data_dir), camera_sql.RIDE_CYCLES_CODED_JOB, cols)


def test_camera_ingest_keeps_running_until_stopped(spark, data_root, tmp_path):
    import threading

    from keyweave.streaming import jobs

    messages = spark.read.parquet(f"{data_root}/sf0.001/camera_messages.parquet")
    parts = [messages.where("msg_id % 2 = 0"), messages.where("msg_id % 2 = 1")]
    parts[0].coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
    stream = spark.readStream.schema(messages.schema).parquet(f"{tmp_path}/topic")
    landed = [threading.Event(), threading.Event()]
    job = threading.Thread(target=jobs.camera_ingest_job, args=(
        spark, stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", {"processingTime": "1 second"},
        lambda frames, batch_id: landed[batch_id].set()))
    job.start()
    try:
        assert landed[0].wait(60)
        parts[1].coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        assert landed[1].wait(60) and job.is_alive()
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    job.join(60)
    assert not job.is_alive()
    cols = ["camera_id", "ts", "pass_count", "msg_id", "received_at"]
    got = spark_rows(jobs.frames_table(spark, f"{tmp_path}/out"), cols)
    assert got == duck_rows(duck(f"{data_root}/sf0.001"), camera_sql.CAMERA_FRAMES, cols)


def test_streaks_go_on_across_batches(spark, tmp_path):
    """One made-up sensor has most lines; it alerts at every fifth breach, wherever batches end."""
    from keyweave.sources.tables import SCHEMAS
    from keyweave.streaming import jobs

    hot = lambda i: i % 101 != 100
    lines = [(i, "busy" if i % 7 else f"sen-{i % 3}", 90 if hot(i) else 20) for i in range(4000)]
    want, count = [], {}
    for i, sensor, t in lines:
        count[sensor] = count.get(sensor, 0) + 1 if t > 50 else 0
        if count[sensor] == 5:
            want.append((sensor, i))
            count[sensor] = 0
    cuts = [0, 3, 1000, 1001, 1002, 4000]
    for first, last in zip(cuts, cuts[1:]):
        spark.createDataFrame([(i, f"{s},{t}") for i, s, t in lines[first:last]], "line_no long, line string").selectExpr(
            "line_no", "timestamp_seconds(line_no) landed_at", "timestamp_seconds(line_no) read_at", "'g' gateway", "line") \
            .write.mode("append").parquet(f"{tmp_path}/feed")
        jobs.sensor_alert_job(spark, spark.readStream.schema(SCHEMAS["sensor_lines"]).parquet(f"{tmp_path}/feed"),
                              f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert sorted((r.sensor_id, r.line_no) for r in jobs.alerts(spark, f"{tmp_path}/out").collect()) == sorted(want)
    assert {r.sensor_id: r["count"] for r in jobs.streak_state(spark, f"{tmp_path}/out").collect()} == {s: c for s, c in count.items() if c}
