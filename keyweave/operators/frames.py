"""Camera frames: validated, de-duplicated messages of the camera topic.

A frame is one ``(camera_id, ts)``. When several valid messages carry the same
frame (producer retries under new ids, landing replays under the same id), the
one with the smallest ``msg_id`` wins. The winner is picked with ``min`` and
``min_by`` in one hash aggregation on ``(camera_id, ts)``, so replays collapse
map-side and a hot camera spreads over many groups.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyweave.functions.parse import camera_fields, check_camera_fields, validate_camera_messages

FRAME_COLUMNS = ["camera_id", "ts", "pass_count", "msg_id", "received_at"]


def dedupe_frames(valid: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (camera_id, ts) among valid messages, smallest msg_id winning."""
    return valid.groupBy("camera_id", "ts").agg(
        F.min_by("pass_count", "msg_id").alias("pass_count"),
        F.min("msg_id").alias("msg_id"),
        F.min_by("received_at", "msg_id").alias("received_at"),
        *[F.min_by(c, "msg_id").alias(c) for c in extra],
    )


def camera_frames(messages: DataFrame) -> DataFrame:
    """Frames of a camera_messages DataFrame: camera_id, ts, pass_count, msg_id,
    received_at."""
    valid = (validate_camera_messages(messages.select("msg_id", "received_at", "payload"))
             .where("valid"))
    return dedupe_frames(valid).select(*FRAME_COLUMNS)


def camera_rejects(messages: DataFrame) -> DataFrame:
    """Invalid messages, one row per msg_id: msg_id, msg_key, received_at,
    payload, reason.

    Rows sharing a msg_id are whole copies, so ``distinct`` over the row
    equals de-duplication by msg_id; it groups by the columns themselves and
    runs as a hash aggregation (keeping the first copy per msg_id would need a
    sort-based aggregate over the string columns).
    """
    checked = validate_camera_messages(messages).where(~F.col("valid"))
    return checked.select("msg_id", "msg_key", "received_at", "payload", "reason").distinct()


def topic_messages(rows: DataFrame) -> DataFrame:
    """Kafka rows (key, value, partition, offset, timestamp) as camera messages.

    The offset becomes the msg_id, so the topic should have one partition or offsets
    that are unique across partitions.
    """
    return rows.select(F.col("offset").alias("msg_id"), F.col("partition").alias("topic_partition"),
                       F.col("timestamp").alias("received_at"), F.col("key").cast("string").alias("msg_key"),
                       F.col("value").cast("string").alias("payload"))


def _id_key(camera_id: Column) -> Column:
    """What camera ids have in common that differ only in A-Z case and outer spaces."""
    return F.translate(F.btrim(camera_id), string.ascii_uppercase, string.ascii_lowercase)


def repaired_frames(messages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Frames that only exist once known sender faults are repaired.

    Three faults are repaired: a head count sent as a string of digits, a time sent in
    seconds, and a camera id that equals exactly one registered id but for case and
    outer spaces. Columns: camera_id, ts, pass_count, msg_id and faults (how many were
    repaired). A frame that some message gives without repair is left out; the
    smallest msg_id wins. Each faulty message is checked as sent and as repaired, so
    the topic is parsed and grouped once.
    """
    registered = (cameras.groupBy(_id_key(F.col("camera_id")).alias("_key"))
                  .agg(F.min("camera_id").alias("_registered"), F.max("camera_id").alias("_other"))
                  .where("_registered = _other").drop("_other"))
    fields = camera_fields(messages.select("msg_id", "payload")).withColumn("_key", _id_key(F.col("_cid")))
    number = F.col("_cc_text").try_cast("bigint")
    quoted = (F.col("_cc_t") == "STRING") & F.col("_cc_text").rlike("\\A[0-9]+\\z") & number.isNotNull()
    in_seconds = (F.col("_ts_t") == "BIGINT") & F.col("_ts").between(1, 99_999_999_999)
    misspelt = (F.col("_cid_t") == "STRING") & (F.col("_registered") != F.col("_cid"))
    faults = sum((F.coalesce(fault, F.lit(False)).cast("int") for fault in (quoted, in_seconds, misspelt)), F.lit(0))
    sent = F.struct("_cid", "_ts", "_cc_t", "_cc", F.lit(0).alias("faults"))
    repaired = F.struct(F.when(misspelt, F.col("_registered")).otherwise(F.col("_cid")).alias("_cid"),
                        F.when(in_seconds, F.col("_ts") * 1000).otherwise(F.col("_ts")).alias("_ts"),
                        F.when(quoted, F.lit("BIGINT")).otherwise(F.col("_cc_t")).alias("_cc_t"),
                        F.when(quoted, number).otherwise(F.col("_cc")).alias("_cc"), faults.alias("faults"))
    versions = fields.join(registered, "_key", "left").select(
        "msg_id", "payload", "_bad_json", "_cid_t", "_ts_t",
        F.inline(F.when(faults > 0, F.array(sent, repaired)).otherwise(F.array(sent))))
    return (check_camera_fields(versions, ["msg_id", "faults"]).where("valid")
            .groupBy("camera_id", "ts").agg(
                F.min_by("pass_count", "msg_id").alias("pass_count"), F.min("msg_id").alias("msg_id"),
                F.min_by("faults", "msg_id").alias("faults"), F.min("faults").alias("_fewest"))
            .where("_fewest > 0").drop("_fewest"))
