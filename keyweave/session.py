"""Session settings and shared work folders.

Jobs that write tables or streaming checkpoints need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; this
module reads it from the session and never falls back to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# The RocksDB provider is required by transformWithStateInPandas.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store, needed by the stateful processors."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). On a cluster it must be set: a machine-local folder would not
    survive the loss of an executor, so this raises. Only under a ``local``
    master, where every executor runs on this machine, is a fresh local
    folder taken when nothing is set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="keyweave-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``keyweave`` importable on the Python workers of this session.

    Operators that run Python inside tasks (grouped pandas functions, the
    stateful processors, the text source) import the package on executors.
    Clusters usually ship it with ``--py-files``; this zips the installed
    package on the driver and adds it to the context once per session.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    # Functions and classes handed to Python workers (processors, grouped
    # pandas steps, the data source, which is also planned in a worker of its
    # own) travel by value, so they do not depend on the package being
    # importable there.
    import keyweave
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(keyweave)
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="keyweave-"), "keyweave.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _SHIPPED.add(id(sc))


def stage(df, name: str, large_rows: bool = False):
    """Write ``df`` once as a parquet table in the shared folder and return a
    DataFrame reading it back.

    Plans that read one derived table along several branches (a prefix scan
    reads its input for the local scan and again for the chunk totals) would
    otherwise recompute it per branch, since column pruning makes the
    branches differ and keeps Spark from reusing the exchange. The written
    table also cuts the lineage, so a lost executor does not force the
    derivation to run again.

    With ``large_rows``, for rows of many megabytes, every row is a row group of its
    own. Parquet looks at the size of a row group only every 100 rows, and Spark reads
    a group in batches of thousands, so tasks would hold all their rows at once.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/{name}"
    writer = df.write.mode("overwrite")
    if large_rows:
        writer = writer.option("parquet.block.row.count.limit", 1)
    writer.parquet(path)
    return spark.read.parquet(path)
