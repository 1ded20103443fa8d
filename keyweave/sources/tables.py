"""Declared schemas and readers for the raw feeds and registry tables.

Schemas are declared rather than inferred so that batch and streaming reads
agree, and so that a streaming read needs no sampling pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAMERA_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

CAMERAS = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("profile_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("frame_period_s", T.IntegerType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

RIDE_PROFILES = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("profile_name", T.StringType()),
    T.StructField("opens_min", T.IntegerType()),
    T.StructField("closes_min", T.IntegerType()),
    T.StructField("peak_frames", T.IntegerType()),
    T.StructField("valley_frames", T.IntegerType()),
    T.StructField("default_min_pass", T.IntegerType()),
])

PROFILE_HOURS = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("min_pass", T.IntegerType()),
])

SENSOR_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("read_at", T.TimestampType()),
    T.StructField("gateway", T.StringType()),
    T.StructField("line", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "camera_messages": CAMERA_MESSAGES,
    "cameras": CAMERAS,
    "ride_profiles": RIDE_PROFILES,
    "profile_hours": PROFILE_HOURS,
    "sensor_lines": SENSOR_LINES,
    "text_lines": TEXT_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table (a parquet file or a folder of parquet files)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(hpath).isDirectory())
    except Exception:
        return os.path.isdir(path)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table with its declared schema.

    A table stored as a folder is watched as a folder. A table stored as one
    file is read by watching its parent folder with a name filter, since the
    file source only watches folders.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
