"""Batch jobs that write the sensor feed's tables.

Each job takes the folder of raw tables and a new output folder, writes its
tables and returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.plans.sensors import overheat_incidents, parsed_lines, routes
from keyweave.session import new_run_dir, stage

INGEST_COLUMNS = ["line_no", "sensor_id", "temperature", "read_at", "gateway", "valid", "error"]


def ingest_sensor_lines(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Parse every line once; write valid readings to ``out_dir/readings`` and
    rejects with their line number and reason to ``out_dir/rejects``. Returns
    both, one row per line."""
    parsed = stage(parsed_lines(spark, data_dir), "parsed_lines")
    (parsed.where("valid").select("line_no", "sensor_id", "temperature", "read_at", "gateway")
           .write.parquet(f"{out_dir}/readings"))
    (parsed.where("not valid").select("line_no", "read_at", "gateway", "error")
           .write.parquet(f"{out_dir}/rejects"))
    readings = spark.read.parquet(f"{out_dir}/readings").select(
        *INGEST_COLUMNS[:5], F.lit(True).alias("valid"), F.lit(None).cast("string").alias("error"))
    rejects = spark.read.parquet(f"{out_dir}/rejects").select(
        "line_no", F.lit(None).cast("string").alias("sensor_id"),
        F.lit(None).cast("int").alias("temperature"), "read_at", "gateway",
        F.lit(False).alias("valid"), "error")
    return readings.unionByName(rejects)


def route_sensor_lines(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Route every line to 'reject', 'breach' or 'normal' and write each route
    to its own folder (``out_dir/route=<name>``). Returns all routed lines."""
    routed = routes(spark, data_dir)
    routed.write.partitionBy("route").parquet(out_dir)
    return spark.read.schema(routed.schema).parquet(out_dir).select("line_no", "route", "sensor_id", "temperature")


def group_incidents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the overheating incidents of all gateways to ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "overheat_incidents")
    overheat_incidents(spark, data_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_sensor_lines(spark, data_dir, new_run_dir(spark, "sensor_ingest"))


def reading_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_sensor_lines(spark, data_dir, new_run_dir(spark, "reading_routes"))
