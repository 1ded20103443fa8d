"""Structured Streaming jobs with checkpoints and idempotent sinks.

Every job takes its input stream, an output folder and a checkpoint folder,
runs until the available input is processed (``availableNow``) and can be
started again on the same checkpoint to continue where it stopped. Sinks
write one folder per micro-batch id with overwrite, so a micro-batch replayed
after a failure replaces its own output instead of adding a copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from keyweave.functions.parse import parse_sensor_lines, validate_camera_messages
from keyweave.functions.text import explode_tokens, tokens
from keyweave.operators.frames import dedupe_frames, topic_messages
from keyweave.operators.scan import millis_chunk, number_chunk, run_positions
from keyweave.session import ship_package, use_rocksdb_state
from keyweave.sources.tables import TEXT_LINES
from keyweave.streaming.tables import JobTables


def wire_schema(schema: T.StructType) -> T.StructType:
    """The schema a Python step emits: every timestamp field ``x`` becomes a
    long ``x__us`` of epoch microseconds. Timestamps cross into pandas as
    wall-clock values of the session zone; epoch numbers do not depend on it."""
    return T.StructType([T.StructField(f"{f.name}__us", T.LongType()) if isinstance(f.dataType, T.TimestampType)
                         else f for f in schema.fields])


def from_wire(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Turn a Python step's output back into ``schema``."""
    return df.select(*[F.timestamp_micros(F.col(f"{f.name}__us")).alias(f.name)
                       if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
                       for f in schema.fields])


def batch_path(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int, fmt: str = "parquet", parts: Sequence[str] = ()) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).partitionBy(*parts).save(batch_path(out, batch_id))


def read_batches(spark: SparkSession, out: str, schema: T.StructType | str, keep_batch: bool = False) -> DataFrame:
    """All micro-batch outputs written by :func:`write_batch` (empty if none)."""
    try:
        found = spark.read.schema(schema).parquet(out)
        return found if keep_batch else found.drop("batch_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_to_end(query, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query, however long it takes.

    With ``timeout_s``, stop the query and raise once that many seconds have passed.
    """
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() or True
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


# --- windowed word count ---------------------------------------------------------

def open_groups(spark: SparkSession, checkpoint: str) -> tuple[DataFrame, int] | None:
    """The groups that a stopped aggregation has not emitted yet, as ``key`` and
    ``value``, and the id of its last batch; None before the first batch."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    saved = operators.where("operatorName = 'stateStoreSave'").select("operatorId", "maxBatchId").first()
    if saved is None:
        return None
    groups = spark.read.format("statestore").option("operatorId", saved.operatorId).load(checkpoint)
    return groups.select("key", "value"), saved.maxBatchId


WORD_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])


def word_count_window_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    size_s: int = 10,
    delay_s: int = 0,
    trigger: dict | None = None,
) -> None:
    """Streaming word count per tumbling window of arrival time.

    ``lines`` is a stream of text lines (line_id, received_at, client_id,
    value). Windows are emitted once the watermark (latest arrival minus
    ``delay_s``) passes their end, as rows in ``out_dir/counts`` and as text
    lines ``word|count|start|end`` in ``out_dir/text``. When the available input
    is used up, the windows still open are written with their counts so far to
    ``out_dir/open`` and ``out_dir/open_text``. They stay open: a later run on the
    same checkpoint goes on counting them. With a ``trigger`` such as
    ``{"processingTime": "10 seconds"}`` the job keeps running.
    """
    counted = (lines.withWatermark("received_at", f"{delay_s} seconds")
               .select("received_at", F.explode(tokens(F.col("value"))).alias("word"))
               .groupBy(F.window("received_at", f"{size_s} seconds"), "word")
               .agg(F.count(F.lit(1)).alias("count"))
               .select(F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), "word", "count"))

    def write(rows: DataFrame, batch_id: int, table: str, text_table: str) -> None:
        rows.persist()
        write_batch(rows, f"{out_dir}/{table}", batch_id)
        text = rows.select(F.concat_ws("|", "word", F.col("count").cast("string"),
                                       F.col("window_start").cast("string"),
                                       F.col("window_end").cast("string")).alias("value"))
        write_batch(text, f"{out_dir}/{text_table}", batch_id, "text")
        rows.unpersist()

    run_to_end(counted.writeStream.outputMode("append")
               .foreachBatch(lambda batch, i: write(batch, i, "counts", "text"))
               .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
    still_open = open_groups(spark, checkpoint)
    if still_open:
        groups, last_batch = still_open
        write(groups.select("key.*", "value.count").select("window.start", "window.end", "word", "count")
              .toDF(*WORD_COUNT_SCHEMA.fieldNames()), last_batch, "open", "open_text")


def word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every window and word, whether closed or still open.

    A count only grows until its window closes, so the greatest is the latest.
    """
    closed, still_open = (read_batches(spark, f"{out_dir}/{table}", WORD_COUNT_SCHEMA) for table in ("counts", "open"))
    return closed.unionByName(still_open).groupBy("window_start", "window_end", "word").agg(F.max("count").alias("count"))


# --- overheating alerts -----------------------------------------------------------

REJECT_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("error", T.StringType()),
])


ALERT_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("read_at", T.TimestampType()),
    T.StructField("streak", T.IntegerType()),
    T.StructField("message", T.StringType()),
])

COUNTERS = {"counters": "sensor_id string, count int"}
COUNTER_PARTS = 64


def sensor_alert_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    threshold: int = 50,
    n: int = 5,
    initial_state: DataFrame | None = None,
) -> None:
    """Five-in-a-row overheating alerts from raw CSV lines, on a stream in line order.

    Lines are parsed once; rejects go to a side output (``out_dir/rejects``, with line_no and
    reason) and never stop the job. Alerts are written as rows (``out_dir/alerts``) and as text
    lines (``out_dir/alert_text``). A sensor's counter rises on a reading above ``threshold``,
    returns to 0 on any other, and alerts and returns to 0 at ``n``. Counters are kept in a table
    from one micro-batch to the next. There, a sensor's count stands for as many readings before
    the batch, so the batch is worked out like a whole feed and a busy sensor is spread over
    many tasks. ``initial_state`` (sensor_id, count) seeds the counters of a new job.
    """
    tables = JobTables(spark, f"{out_dir}/state", COUNTERS)
    part = F.pmod(F.hash("sensor_id"), F.lit(COUNTER_PARTS)).cast("bigint").alias("part")

    def keep(counts: DataFrame, batch_id: int) -> None:
        counts = counts.select("sensor_id", "count", part)
        tables.replace("counters", counts.where("count > 0"), counts.select("sensor_id", "part"),
                       list(range(COUNTER_PARTS)), batch_id)
        tables.commit(batch_id)

    if initial_state is not None and tables.last_batch < 0:
        keep(initial_state, -1)

    def update(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.last_batch:
            return
        batch.persist()
        write_batch(batch.where(~F.col("valid")).select("line_no", "line", "error"), f"{out_dir}/rejects", batch_id)
        readings = batch.where("valid").select("sensor_id", "line_no", "read_at", (F.col("temperature") > threshold).alias("breach"))
        start = readings.agg(F.min("line_no")).first()[0] or 0
        earlier = tables.read("counters").select(
            "sensor_id", F.explode(F.sequence(F.lit(start) - F.col("count"), F.lit(start) - 1)).alias("line_no"),
            F.lit(None).cast("timestamp").alias("read_at"), F.lit(True).alias("breach"))
        placed = run_positions(readings.unionByName(earlier), ["sensor_id"], ["line_no"], number_chunk(F.col("line_no")),
                               F.col("breach"), "position").persist()
        alerts = placed.where(f"position > 0 and position % {n} = 0").select(
            "sensor_id", "line_no", "read_at", F.lit(n).alias("streak"),
            F.format_string(f"sensor %s read above {threshold} degrees {n} times in a row", "sensor_id").alias("message"))
        write_batch(alerts, f"{out_dir}/alerts", batch_id)
        write_batch(alerts.select("message"), f"{out_dir}/alert_text", batch_id, "text")
        keep(placed.groupBy("sensor_id").agg((F.max_by("position", "line_no") % n).cast("int").alias("count")), batch_id)
        placed.unpersist()
        batch.unpersist()

    foreach_batch_sink(parse_sensor_lines(lines), checkpoint, update)


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_alert_batches(spark, out_dir).drop("batch_id")


def read_alert_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts with the ``batch_id`` that found them."""
    schema = T.StructType([*ALERT_SCHEMA, T.StructField("batch_id", T.LongType())])
    return read_batches(spark, f"{out_dir}/alerts", schema, keep_batch=True)


def streak_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streak counters of a stopped alert job: sensor_id, count."""
    return JobTables(spark, f"{out_dir}/state", COUNTERS).read("counters").drop("part")


# --- camera ingest -----------------------------------------------------------------

FRAME_SCHEMA = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("pass_count", T.IntegerType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

CAMERA_REJECT_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def span_of(ts: Column) -> Column:
    """The number of the span of time, about 70 minutes long, by which frames are kept."""
    return millis_chunk(ts)


def camera_ingest_job(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None, then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Validate the camera topic on a stream into a frames table and a
    quarantine.

    Each micro-batch writes its invalid messages (one row per msg_id) to
    ``out_dir/rejects`` and its frame winners (smallest msg_id per camera_id
    and ts) to ``out_dir/frames``. The frames table is an upsert keyed by
    (camera_id, ts): :func:`frames_table` keeps the winner across all batches,
    so replays, retries in later batches and re-run batches leave one row per
    key and the result does not depend on how the input was split.

    ``then`` is called with the frames of each micro-batch, copies included, and its id once
    they are written. With a ``trigger`` such as ``{"processingTime": "10 seconds"}`` the job
    keeps running until its query is stopped.
    """
    # Both outputs read the kept batch, which holds the raw message of rejects only.
    raw = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in ("msg_key", "payload")]
    checked = validate_camera_messages(messages).select(*FRAME_SCHEMA.fieldNames(), "valid", "reason", *raw)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        bad = (batch.where(~F.col("valid"))
               .select("msg_id", "msg_key", "received_at", "payload", "reason").distinct())
        write_batch(bad, f"{out_dir}/rejects", batch_id)
        valid = batch.where("valid")
        good = dedupe_frames(valid).select(*FRAME_SCHEMA.fieldNames())
        spans = good.withColumn("part", span_of(F.col("ts"))).hint("rebalance", "part")    # few files for each span
        write_batch(spans, f"{out_dir}/frames", batch_id, parts=["part"])
        if then:
            then(valid.select(*FRAME_SCHEMA.fieldNames()), batch_id)
        batch.unpersist()

    q = (checked.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"availableNow": True})).start())
    run_to_end(q)


def frame_parts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The frames as written, with their ``batch_id`` and their span of time, ``part``.

    A frame may occur in several batches. Filters on both columns choose the files to read.
    """
    schema = T.StructType([*FRAME_SCHEMA, T.StructField("batch_id", T.LongType()), T.StructField("part", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/frames")


def frames_table(spark: SparkSession, out_dir: str, new: DataFrame | None = None, batch_id: int | None = None) -> DataFrame:
    """The upserted frames: one row per (camera_id, ts), smallest msg_id.

    With ``new``, the frames of micro-batch ``batch_id`` are taken from there, not from its files.
    """
    if new is None:
        parts = read_batches(spark, f"{out_dir}/frames", FRAME_SCHEMA)
    else:
        parts = frame_parts(spark, out_dir).where(F.col("batch_id") != batch_id).drop("batch_id", "part").unionByName(new)
    return dedupe_frames(parts).select(*FRAME_SCHEMA.fieldNames())


def camera_rejects_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rejects", CAMERA_REJECT_SCHEMA).distinct()


# --- ride board -------------------------------------------------------------------

BOARD_SCHEMA = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("last_frame_at", T.TimestampType()),
    T.StructField("last_pass_count", T.IntegerType()),
    T.StructField("last_departed_at", T.TimestampType()),
    T.StructField("last_riders", T.LongType()),
    T.StructField("boarded", T.LongType()),
    T.StructField("updated_in", T.LongType()),
])


def ride_board_job(spark: SparkSession, topic: DataFrame, board_of: Callable[[DataFrame], DataFrame],
                   out_dir: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep one current row per camera from a stream of Kafka rows.

    Each micro-batch adds its frames to the frames table, then ``board_of`` works out the
    rows of the cameras it touched from all their frames, so late frames and replays
    count as if they had come in order. :func:`ride_board` reads the board. With a
    ``trigger`` the job keeps running, as :func:`camera_ingest_job` does.
    """
    def update(new: DataFrame, batch_id: int) -> None:
        touched = new.select("camera_id").distinct()
        frames = frames_table(spark, out_dir, new, batch_id).join(touched, "camera_id", "left_semi")
        rows = board_of(frames).withColumn("updated_in", F.lit(batch_id).cast("bigint"))
        write_batch(rows.select(*BOARD_SCHEMA.fieldNames()), f"{out_dir}/board", batch_id)

    camera_ingest_job(spark, topic_messages(topic), out_dir, checkpoint, trigger, update)


def ride_board(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest row of every camera."""
    columns = BOARD_SCHEMA.fieldNames()[1:-1]
    return (read_batches(spark, f"{out_dir}/board", BOARD_SCHEMA).groupBy("camera_id")
            .agg(F.max_by(F.struct(*columns), "updated_in").alias("_row")).select("camera_id", "_row.*"))


# --- token streams ----------------------------------------------------------------

def foreach_batch_sink(df: DataFrame, checkpoint: str,
                       callback: Callable[[DataFrame, int], None]) -> None:
    """Hand every micro-batch of ``df`` to a user callback, once per batch id
    (a replayed batch is handed over again with the same id)."""
    q = (df.writeStream.foreachBatch(callback).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def token_stream_job(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str,
                     callback: Callable[[DataFrame, int], None] | None = None) -> None:
    """Split a line stream into tokens (line_id, position, token) and deliver
    them to ``callback``; by default each batch is stored under ``out_dir``."""
    toks = explode_tokens(lines.select("line_id", "value")).select("line_id", "position", "token")
    foreach_batch_sink(toks, checkpoint,
                       callback or (lambda b, i: write_batch(b, out_dir, i)))


def word_pair_stream_job(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """(word, 1) records of a line stream, stored as rows and printed as
    ``(word,1)`` text lines."""
    pairs = (explode_tokens(lines.select("line_id", "value"))
             .select("line_id", "position", F.col("token").alias("key"), F.lit(1).alias("count")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, f"{out_dir}/pairs", batch_id)
        write_batch(batch.select(F.format_string("(%s,%d)", "key", "count").alias("value")),
                    f"{out_dir}/text", batch_id, "text")
        batch.unpersist()

    foreach_batch_sink(pairs, checkpoint, sink)


def keyed_pass_through_job(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str,
                           partitions: int | None = None) -> None:
    """(word, 1) records hash-partitioned by word on a stream; every record is
    passed on unchanged, tagged with the partition that handled it.

    Without ``partitions`` there are as many as the session's shuffles have; the
    checkpoint keeps that number for later runs."""
    pairs = (explode_tokens(lines.select("line_id", "value"))
             .select("line_id", "position", F.col("token").alias("word"), F.lit(1).alias("count")))
    routed = pairs.repartition(*([partitions] if partitions else []), "word").withColumn("part", F.spark_partition_id())

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, f"{out_dir}/records", batch_id)
        write_batch(batch.select(F.format_string("%d> (%s,%d)", "part", "word", "count").alias("value")),
                    f"{out_dir}/text", batch_id, "text")
        batch.unpersist()

    foreach_batch_sink(routed, checkpoint, sink)


# --- camera windows on a stream ------------------------------------------------

WINDOW_SCHEMA = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("frames", T.LongType()),
    T.StructField("riders", T.LongType()),
])

FRAME_EVENT = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("pass_count", T.IntegerType()),
])

END_CAMERA = "__end_of_input__"


def _frame_events(messages: DataFrame) -> DataFrame:
    return (validate_camera_messages(messages).where("valid")
            .select(*FRAME_EVENT.fieldNames()))


def run_until_idle(query) -> None:
    """Let a continuously triggered query process everything available, then
    stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def late_frame_drop_job(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint: str,
                        size_s: int = 10, delay_s: int = 60) -> None:
    """Frames and riders per camera and event-time window on a stream.

    The watermark trails the latest frame time by ``delay_s``; a window is
    emitted once (append mode) when the watermark passes its end, and frames
    behind the watermark are dropped. Copies of a frame are dropped within
    the watermark. Final windows go to ``out_dir/windows``; the rows dropped by
    the watermark, per micro-batch, to ``out_dir/dropped``. Windows still open when
    the available input is used up go to ``out_dir/open`` as they are so far; a later
    run on the same checkpoint goes on with them.
    """
    counted = (_frame_events(messages).withWatermark("ts", f"{delay_s} seconds")
               .dropDuplicatesWithinWatermark(["camera_id", "ts"])
               .groupBy(F.window("ts", f"{size_s} seconds"), "camera_id")
               .agg(F.count(F.lit(1)).alias("frames"),
                    F.sum(F.col("pass_count").cast("bigint")).alias("riders"))
               .select("camera_id", F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), "frames", "riders"))
    dropped: dict[int, int] = {}
    started = []

    def note_dropped() -> None:
        """Spark remembers the latest batches only, so their figures are noted at every batch."""
        for p in started[0].recentProgress if started else []:
            dropped[p["batchId"]] = sum(op.get("numRowsDroppedByWatermark", 0) for op in p.get("stateOperators", []))

    def write(batch: DataFrame, batch_id: int) -> None:
        note_dropped()
        write_batch(batch, f"{out_dir}/windows", batch_id)

    started.append(counted.writeStream.outputMode("append").foreachBatch(write)
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(started[0])
    note_dropped()
    if dropped:
        spark.createDataFrame(sorted(dropped.items()), "batch_id bigint, dropped bigint") \
            .write.mode("append").parquet(f"{out_dir}/dropped")
    still_open = open_groups(spark, checkpoint)
    if still_open:
        groups, last_batch = still_open
        write_batch(groups.select("key.camera_id", "key.window.start", "key.window.end", "value.*")
                    .toDF(*WINDOW_SCHEMA.fieldNames()), f"{out_dir}/open", last_batch)


def window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest counts of every camera window, final or still open."""
    final, still_open = (read_batches(spark, f"{out_dir}/{table}", WINDOW_SCHEMA) for table in ("windows", "open"))
    return (final.unionByName(still_open).groupBy("camera_id", "window_start", "window_end")
            .agg(F.max("frames").alias("frames"), F.max("riders").alias("riders")))


# --- keyed event-time jobs -------------------------------------------------------

FAR_FUTURE = "9999-12-31 00:00:00"


def _write_marker(spark: SparkSession, control_dir: str, schema: T.StructType, marker_col: str,
                  event_col: str, at: str) -> None:
    row = {f.name: None for f in schema.fields}
    row[marker_col] = END_CAMERA
    marker = spark.createDataFrame([tuple(row.values())], schema).withColumn(
        event_col, F.to_timestamp(F.lit(at)))
    marker.write.mode("append").parquet(control_dir)


def event_time_job(
    spark: SparkSession,
    events: DataFrame,
    key_col: str,
    event_col: str,
    processor,
    out_schema: T.StructType,
    out_dir: str,
    checkpoint: str,
    delay_s: int = 0,
    dedupe: list[str] | None = None,
    prepare=None,
    end_at: str | None = FAR_FUTURE,
    marker_col: str | None = None,
    input_complete: bool = True,
) -> None:
    """Run a keyed event-time processor over ``events`` to completion.

    The watermark trails the latest ``event_col`` by ``delay_s``; rows later
    than that are dropped by the stateful operator. ``dedupe`` drops copies
    within the watermark; ``prepare`` may transform the watermarked stream
    (for example explode tokens) before it is grouped by ``key_col``; the
    end-of-input marker is recognised by ``marker_col`` (default the key). Output
    rows go to ``out_dir/rows``, one folder per micro-batch. With ``end_at``
    the input is then declared complete at that event time: a marker row moves
    the watermark there (``end_at`` plus the delay), and a second marker
    provides the batch in which the timers due by then fire. With
    ``input_complete`` the first marker goes in with the input.
    """
    use_rocksdb_state(spark)
    ship_package(spark)
    control = f"{out_dir}/_control"
    _mkdirs(spark, control)
    schema = events.schema
    both = events.unionByName(spark.readStream.schema(schema).parquet(control))
    marked = both.withWatermark(event_col, f"{delay_s} seconds")
    if dedupe:
        marked = marked.dropDuplicatesWithinWatermark(dedupe)
    marker_col = marker_col or key_col
    # The condition names the event time so the optimizer keeps it above the
    # watermark (filters that do not are pushed below it), which must still
    # see the marker to advance.
    is_marker = (F.col(marker_col) == END_CAMERA) & F.col(event_col).isNotNull()
    marked = marked.where(~F.coalesce(is_marker, F.lit(False)))
    if prepare is not None:
        marked = prepare(marked)
    # Column names handed to the processor must not start with an underscore:
    # the grouped rows are rebuilt as named tuples, which rename such fields.
    marked = marked.withColumn("event_us", F.unix_micros(event_col))
    out = from_wire(marked.groupBy(key_col).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=wire_schema(out_schema), outputMode="Append",
        timeMode="EventTime"), out_schema)

    def run() -> None:
        q = (out.writeStream.outputMode("append")
             .foreachBatch(lambda b, i: write_batch(b, f"{out_dir}/rows", i))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        run_to_end(q)

    markers = 0
    if end_at is not None:
        shifted = spark.sql(f"SELECT CAST(TIMESTAMP '{end_at}' + make_dt_interval(0, 0, 0, {delay_s}) AS STRING)") \
            .first()[0] if end_at != FAR_FUTURE else FAR_FUTURE
        markers = 2
        if input_complete:
            _write_marker(spark, control, schema, marker_col, event_col, shifted)
            markers -= 1
    run()
    for _ in range(markers):
        _write_marker(spark, control, schema, marker_col, event_col, shifted)
        run()


def event_rows(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rows", schema)
