"""Hand rows to a caller's own sink, each once, although deliveries fail and jobs restart.

Rows go out in portions, many at a time and each in one task. For a portion the sink gets
``open`` with the portion's id, ``process`` with one row after the other, and ``close`` with the
error, if there was one. Once ``close`` has returned without any failure, the task notes the id in a
shared folder, and the portion is never delivered again. Any other is delivered from its start, with
the same id and rows. Only if a machine is lost between ``close`` and the note does an id come twice;
a sink that can't take that should remember the last ids.
"""

from __future__ import annotations

from typing import Protocol

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keyweave.session import ship_package, stage


class Sink(Protocol):
    def open(self, portion: str) -> None: ...
    def process(self, row: Row) -> None: ...
    def close(self, error: Exception | None) -> None: ...


def _file(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def _exists(path: str) -> bool:
    system, place = _file(path)
    return system.get_file_info(place).type != FileType.NotFound


def _note(path: str) -> None:
    system, place = _file(path)
    system.create_dir(place.rpartition("/")[0])
    with system.open_output_stream(place):
        pass


def _deliver(sink: Sink, ledger: str, order: str):
    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        portion, error = key[0], None
        if not _exists(f"{ledger}/{portion}"):
            columns = [c for c in rows.columns if c != "portion"]
            try:
                sink.open(portion)
                for values in rows.sort_values(order)[columns].itertuples(index=False, name=None):
                    sink.process(Row(**dict(zip(columns, values))))
            except Exception as failure:
                error = failure
            try:
                sink.close(error)
            except Exception as failure:
                error = error or failure
            if error is None:
                _note(f"{ledger}/{portion}")
        return pd.DataFrame({"portion": [portion], "error": pd.Series([error and repr(error)], dtype=object)})
    return run


def deliver(rows: DataFrame, portion: Column, order: str, sink: Sink, ledger: str, attempts: int = 5) -> None:
    """Deliver all ``rows`` that have not been delivered yet, each portion in ``order``.

    ``portion`` names a row's portion; it must give the same rows the same name at every call and keep
    portions small enough for a task. Times reach the sink as the session's local time. Raises
    once a portion has failed ``attempts`` times.
    """
    spark = rows.sparkSession
    ship_package(spark)
    left = rows.withColumn("portion", portion)
    for attempt in range(attempts):
        found = stage(left.groupBy("portion").applyInPandas(_deliver(sink, ledger, order), "portion string, error string"), "deliveries")
        failed = found.where("error is not null")
        example = failed.first()
        if example is None:
            return
        left = left.join(failed.select("portion"), "portion", "left_semi")
    raise RuntimeError(f"portion {example.portion} was not delivered: {example.error}")


class RehearsedSink:
    """Keeps the rows of delivered portions as files in ``folder``. It fails the first time that it
    closes a portion with rows, so that every run shows whether its caller recovers."""

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, portion: str) -> None:
        self.portion, self.rows = portion, []

    def process(self, row: Row) -> None:
        self.rows.append(row.asDict())

    def close(self, error: Exception | None) -> None:
        if error is None and self.rows:
            if not _exists(f"{self.folder}/failed_once"):
                _note(f"{self.folder}/failed_once")
                raise OSError("rehearsed failure")
            system, place = _file(f"{self.folder}/rows")
            system.create_dir(place)
            pq.write_table(pa.Table.from_pylist(self.rows), f"{place}/{self.portion}.parquet", filesystem=system)

    @staticmethod
    def kept(spark, folder: str, schema: str) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(f"{folder}/rows")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)
