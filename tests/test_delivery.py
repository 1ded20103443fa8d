"""Deliveries to a caller's sink that fails in every possible step."""

from __future__ import annotations

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from compare import duck, duck_rows, spark_rows
from keyweave.plans import sensors_sql, streams
from keyweave.streaming.delivery import deliver


cloudpickle.register_pickle_by_value(sys.modules[__name__])    # workers can't import tests


class LogSink:
    """Writes what happens to files; fails in one step of each portion, as often as it is told."""

    def __init__(self, folder: str, failures: int):
        self.folder, self.failures = folder, failures

    def _log(self, what: str) -> None:
        with open(f"{self.folder}/{self.portion}", "a") as log:
            print(what, file=log)

    def _fail(self, step: int) -> None:
        if self.tries <= self.failures and int(self.portion) % 3 == step:
            raise ValueError(f"step {step}")

    def open(self, portion: str) -> None:
        self.portion = portion
        self._log("open")
        with open(f"{self.folder}/{portion}") as log:
            self.tries = log.read().split().count("open")
        self._fail(0)

    def process(self, row) -> None:
        self._log(str(row.id))
        if row.id % 10 == 4:
            self._fail(1)

    def close(self, error) -> None:
        self._log("failed" if error else "closed")
        self._fail(2)


def test_each_portion_is_delivered_once(spark, tmp_path):
    rows, ledger = spark.range(60).repartition(5), str(tmp_path / "ledger")
    portion = F.floor(F.col("id") / 10).cast("string")
    (tmp_path / "log").mkdir()
    for _ in range(2):      # the second call has nothing to deliver
        deliver(rows, portion, "id", LogSink(str(tmp_path / "log"), 2), ledger)
    whole = lambda p: ["open", *map(str, range(10 * p, 10 * p + 10)), "closed"]
    for p in range(6):
        tried = [["open", "failed"], ["open", *map(str, range(10 * p, 10 * p + 5)), "failed"], whole(p)][p % 3]
        assert (tmp_path / "log" / str(p)).read_text().split() == tried * 2 + whole(p)
    with pytest.raises(RuntimeError, match="step"):
        deliver(rows, portion, "id", LogSink(str(tmp_path / "log"), 99), str(tmp_path / "other"), attempts=2)


def test_alerts_are_kept_once(spark, data_root, tmp_path):
    data_dir, cols = f"{data_root}/sf0.001", ["line_no", "sensor_id", "read_at", "message"]
    want = duck_rows(duck(data_dir), sensors_sql.SENSOR_ALERT_JOB, cols)
    for _ in range(2):      # started again without new lines
        assert spark_rows(streams.delivered_alerts(spark, data_dir, job_dir=str(tmp_path)), cols) == want
    assert want and (tmp_path / "kept/failed_once").exists()
