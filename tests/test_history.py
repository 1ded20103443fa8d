"""Rides as they were known at earlier moments, against the rides of the messages received by then."""

from __future__ import annotations

import datetime as dt
import random
import shutil

import pytest
from pyspark.sql import functions as F

from keyweave.operators import history
from keyweave.plans import camera, ride_reports
from keyweave.sources.tables import read_table

DAY = dt.timedelta(days=1)
FIRST = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def late_topic(spark, data_root, tmp_path_factory):
    """Two registered cameras over four days with made-up frames. Some arrive days late, some
    again with another count, and some exactly at a moment of publication."""
    folder = str(tmp_path_factory.mktemp("late"))
    for name in ("cameras", "ride_profiles", "profile_hours"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")
    cameras = [r[0] for r in read_table(spark, folder, "cameras").orderBy("camera_id").select("camera_id").limit(2).collect()]
    rng, rows = random.Random(2), []
    for name in [*cameras, "not registered"]:
        at = FIRST
        while at < FIRST + 4 * DAY:
            boarding = rng.random() < 0.5
            for _ in range(rng.randrange(1, 20)):
                delay = rng.choices([1, 7000, 200_000], [30, 2, 1])[0] * rng.random()
                received = at + dt.timedelta(seconds=delay)
                if rng.random() < 0.01:
                    received = received.replace(hour=1, minute=0, second=0, microsecond=0) + DAY
                rows.append((name, int(at.timestamp() * 1000), 3 * boarding, received))
                if rng.random() < 0.02:
                    rows.append((name, int(at.timestamp() * 1000), 5, received - dt.timedelta(seconds=rng.choice([0, -90_000]))))
                at += dt.timedelta(seconds=3)
            at += dt.timedelta(seconds=rng.choice([0, 0, 0, 20_000]))
    ids = random.Random(1).sample(range(len(rows)), len(rows))
    (spark.createDataFrame([(i, 1, received, name, f'{{"camera_id": "{name}", "ts": {ts}, "cross_count": {n}}}')
                            for i, (name, ts, n, received) in zip(ids, rows)],
                           read_table(spark, f"{data_root}/sf0.001", "camera_messages").schema)
     .write.parquet(f"{folder}/camera_messages.parquet"))
    return folder


def received_before(spark, folder: str, moment: dt.datetime, name: str) -> str:
    """A copy of the tables with the messages received before ``moment``."""
    part = f"{folder}/{name}"
    read_table(spark, folder, "camera_messages").where(F.col("received_at") < F.lit(moment)).write.parquet(f"{part}/camera_messages.parquet")
    for table in ("cameras", "ride_profiles", "profile_hours"):
        shutil.copyfile(f"{folder}/{table}.parquet", f"{part}/{table}.parquet")
    return part


def test_spans_are_read_many_at_a_time(spark):
    """Spans end within a batch, go on over several, or share one."""
    sizes = {("a", 0): 1, ("a", 1): 12, ("b", 1): 4, ("b", -2): 5, ("c", 7): 2}
    rows = spark.createDataFrame([(*key, n) for key, size in sizes.items() for n in range(size)],
                                 "camera_id string, part bigint, n bigint").repartition(3)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, 5)
    try:
        found = history._for_each_span(rows, lambda key, columns: [(*key, sorted(columns["n"].tolist()))],
                                       "camera_id string, part bigint, all array<bigint>").collect()
    finally:
        spark.conf.set(name, usual)
    assert sorted((r.camera_id, r.part, r["all"]) for r in found) == sorted((*key, list(range(size))) for key, size in sizes.items())


def test_restated_reports(spark, late_topic):
    report = lambda folder: {(r.camera_id, r.day): (r.rides, r.riders) for r in camera.daily_report(spark, folder).collect()}
    final, want = report(late_topic), {}
    for n in range(4):
        day = (FIRST + n * DAY).date()
        early = report(received_before(spark, late_topic, FIRST + (n + 1) * DAY + dt.timedelta(hours=1), f"day{n}"))
        want |= {key: (early.get(key, (0, 0)), final.get(key, (0, 0))) for key in early.keys() | final.keys() if key[1] == day}
    found = ride_reports.restated_reports(spark, late_topic).collect()
    got = {(r.camera_id, r.day): ((r.published_rides, r.published_riders), (r.final_rides, r.final_riders)) for r in found}
    assert {k: v for k, v in got.items() if k[1] < (FIRST + 4 * DAY).date()} == want
    assert all(r.restated == (a != b) for r, (a, b) in zip(found, got.values())) and any(r.restated for r in found)


def test_ride_changes_rebuild_the_table(spark, late_topic, tmp_path):
    """The first run sees two days of messages, the second all of them."""
    step = 6 * 3600
    cut = FIRST + 2 * DAY
    rides = lambda folder: {(r.camera_id, r.start_time): tuple(r)[2:] for r in camera.profile_rides(spark, folder).collect()}
    early = received_before(spark, late_topic, cut, "changes")
    first = ride_reports.publish_ride_changes(spark, early, step, str(tmp_path / "out")).collect()
    changes = ride_reports.publish_ride_changes(spark, late_topic, step, str(tmp_path / "out")).collect()
    assert set(first) <= set(changes) and len(set(changes)) == len(changes)
    assert {r.change for r in changes} == {"insert", "update", "delete"}
    follower, moments = {}, {cut: rides(early)}
    for r in sorted(changes, key=lambda r: r.changed_at):
        at = r.changed_at.replace(tzinfo=dt.timezone.utc) if r.changed_at.tzinfo is None else r.changed_at
        if moments and at > min(moments):
            assert follower == moments.pop(min(moments))
        key = (r.camera_id, r.start_time)
        assert (key in follower) == (r.change != "insert")
        if r.change == "delete":
            del follower[key]
        else:
            assert follower.get(key) != (r.end_time, r.riders, r.closed_at)
            follower[key] = (r.end_time, r.riders, r.closed_at)
    assert not moments and follower == rides(late_topic)
    assert len(ride_reports.publish_ride_changes(spark, late_topic, step, str(tmp_path / "out")).collect()) == len(changes)
