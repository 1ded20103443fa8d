"""A replayable, partitioned source that serves a parquet table in id order.

Readable as a batch (``spark.read.format("keyweave_feed")``) and as a stream
(``spark.readStream.format("keyweave_feed")``). Work is split by parquet row
group: the driver only reads file footers to plan partitions, and every
partition reads its own row group on an executor, keeping the rows whose id
lies in the requested range, in id order.

As a stream the source reports its progress as the largest id delivered, so
a restart from a checkpoint resumes after the last committed id: no row is
repeated or skipped. Files added to a watched folder are picked up by later
micro-batches, provided their ids are larger than those already served.

Options: ``path`` (a parquet file or folder) and ``order`` (an integer id
column, default ``line_id``). The source has no rate limit: Spark asks for the
latest offset before telling a resumed reader where it stopped, so a limit
could not be applied without risking an offset that moves backwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)
from pyspark.sql.types import StructType

FORMAT = "keyweave_feed"


@dataclass
class RowGroupSlice(InputPartition):
    """One row group of one file, restricted to ids in (after, upto]."""
    filesystem: object
    path: str
    row_group: int
    after: int | None
    upto: int | None


class _Footers:
    """Row groups of a table with their id ranges, read once per file.

    Files are opened through the table's own filesystem. A file is read again
    only if its size or modification time has changed.
    """

    def __init__(self, path: str, order: str):
        self.path, self.order, self.known = path, order, {}

    def row_groups(self) -> list[tuple[object, str, int, int | None, int | None]]:
        """(filesystem, file, row group, min id, max id); no ids for an empty row group."""
        import pyarrow.dataset as ds

        dataset = ds.dataset(self.path, format="parquet")
        out = []
        for frag in dataset.get_fragments():
            info = dataset.filesystem.get_file_info(frag.path)
            key = (frag.path, info.size, info.mtime_ns)
            if key not in self.known:
                frag.ensure_complete_metadata()
                self.known[key] = [(dataset.filesystem, frag.path, rg.id, *self._range(dataset.filesystem, frag.path, rg))
                                   for rg in frag.row_groups]
            out += self.known[key]
        return out

    def _range(self, filesystem, path: str, rg) -> tuple[int | None, int | None]:
        """From the statistics, or from the id column of a row group without any."""
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        stats = (rg.statistics or {}).get(self.order)
        if not stats:
            with filesystem.open_input_file(path) as file:
                stats = pc.min_max(pq.ParquetFile(file).read_row_group(rg.id, columns=[self.order])[self.order]).as_py()
        return stats["min"], stats["max"]


def _utc_micros(table):
    """Timestamps as microseconds in UTC, the form Spark reads. Files written
    by Spark store INT96 timestamps, which read back as naive nanoseconds of
    UTC instants."""
    import pyarrow as pa

    for i, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type) and (field.type.unit != "us" or field.type.tz is None):
            target = pa.timestamp("us", tz="UTC")
            table = table.set_column(i, field.name, table.column(i).cast(target, safe=False))
    return table


def _read_slice(part: RowGroupSlice, order: str, columns: list[str]) -> Iterator:
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    with part.filesystem.open_input_file(part.path) as file:
        table = pq.ParquetFile(file).read_row_group(part.row_group, columns=columns)
    table = _utc_micros(table)
    ids = table.column(order)
    mask = None
    if part.after is not None:
        mask = pc.greater(ids, part.after)
    if part.upto is not None:
        m2 = pc.less_equal(ids, part.upto)
        mask = m2 if mask is None else pc.and_(mask, m2)
    if mask is not None:
        table = table.filter(mask)
    table = table.sort_by(order)
    yield from table.to_batches(max_chunksize=65_536)


class _BatchReader(DataSourceReader):
    def __init__(self, path: str, order: str, schema: StructType):
        self.order, self.columns, self.footers = order, schema.fieldNames(), _Footers(path, order)

    def partitions(self):
        return [RowGroupSlice(fs, p, rg, None, None) for fs, p, rg, _, _ in self.footers.row_groups()]

    def read(self, partition):
        if partition is not None:    # a table without row groups is read as one part without a slice
            yield from _read_slice(partition, self.order, self.columns)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, path: str, order: str, schema: StructType):
        self.order, self.columns, self.footers = order, schema.fieldNames(), _Footers(path, order)

    def initialOffset(self) -> dict:
        return {"upto": None}

    def latestOffset(self) -> dict:
        highs = [hi for *_, hi in self.footers.row_groups() if hi is not None]
        return {"upto": max(highs) if highs else None}

    def partitions(self, start: dict, end: dict):
        after, upto = start.get("upto"), end.get("upto")
        if upto is None or (after is not None and upto <= after):
            return []
        parts = []
        for fs, p, rg, lo, hi in self.footers.row_groups():
            if hi is not None and after is not None and hi <= after:
                continue
            if lo is not None and lo > upto:
                continue
            parts.append(RowGroupSlice(fs, p, rg, after, upto))
        return parts

    def read(self, partition):
        yield from _read_slice(partition, self.order, self.columns)

    def commit(self, end: dict) -> None:
        pass


class OrderedFeed(DataSource):
    """Serves a parquet table in id order as a batch or a stream."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def _opts(self) -> tuple[str, str]:
        return self.options["path"], self.options.get("order", "line_id")

    def schema(self):
        import pyarrow.dataset as ds
        from pyspark.sql.pandas.types import from_arrow_schema

        path, _ = self._opts()
        return from_arrow_schema(ds.dataset(path, format="parquet").schema)

    def reader(self, schema: StructType) -> DataSourceReader:
        path, order = self._opts()
        return _BatchReader(path, order, schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        path, order = self._opts()
        return _StreamReader(path, order, schema)


def register(spark) -> None:
    """Register the source on the session under ``keyweave_feed``."""
    from keyweave.session import ship_package

    ship_package(spark)
    spark.dataSource.register(OrderedFeed)
