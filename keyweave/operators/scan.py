"""Keyed prefix scans that stay parallel when one key is hot.

Order-dependent per-key operators (running totals, the previous row, the last
row matching a condition, run and session ids) are prefix aggregates over each
key's rows in order. A plain ``Window.partitionBy(key).orderBy(...)`` puts all
of a key's rows into one task, so a key holding a third of the table runs on
one core. :func:`keyed_scan` instead works in two levels:

1. Rows are cut into chunks by a chunk column (for example a bucket of the
   order column). Each ``(key, chunk)`` runs a local window scan in parallel.
2. Per ``(key, chunk)`` totals (one row per chunk) are scanned per key in
   chunk order, giving the carry from all earlier chunks. That table has one
   row per non-empty chunk, so even a hot key has only ``span / width`` rows.
3. The carry is joined back on ``(key, chunk)``; the big side keeps the
   partitioning of step 1, and adaptive execution broadcasts the carry when it
   turns out small.

The supported aggregates are associative: ``sum``, ``count``, ``max`` and
``min``. ``max`` over a struct whose first fields are the order columns gives
the latest earlier row ("last value"), which is how lags and "last row where"
are expressed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

# Default chunk widths. With an order column unique within a key, a chunk
# holds at most ``width`` rows, which bounds the work of one task.
LINE_CHUNK = 1 << 22          # 4,194,304 consecutive line numbers
MILLIS_CHUNK = 1 << 22        # about 70 minutes of millisecond timestamps


@dataclass(frozen=True)
class Agg:
    """One scan output: ``kind`` of ``expr`` over the rows before (or up to) a row."""
    name: str
    kind: str          # "sum", "count", "max" or "min"
    expr: Column
    inclusive: bool | None = None   # overrides the scan's default when set


def _agg(kind: str, c: Column) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    raise ValueError(f"unsupported scan aggregate {kind!r}")


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def millis_chunk(ts: Column, width_ms: int = MILLIS_CHUNK) -> Column:
    """Chunk id of a timestamp: epoch milliseconds divided by ``width_ms``."""
    return F.floor(F.unix_millis(ts) / F.lit(width_ms))


def micros_chunk(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us))


def number_chunk(n: Column, width: int = LINE_CHUNK) -> Column:
    return F.floor(n / F.lit(width))


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    aggs: Sequence[Agg],
    inclusive: bool = True,
    reverse: bool = False,
) -> DataFrame:
    """Add one column per :class:`Agg`: its aggregate over the key's rows before
    the current row in ``order`` (``inclusive`` adds the row itself).

    With ``reverse=True`` the scan runs over the rows *after* the current row,
    which gives "next row" values. ``chunk`` must be non-decreasing in
    ``order`` within a key (a bucket of the first order column is).
    ``order`` should be unique within a key so that results are deterministic.
    Keys may be empty for a global scan.
    """
    keys = list(keys)
    part = keys + [CHUNK]
    if reverse:
        ordering = [F.col(c).desc() for c in order]
        chunk_order = F.col(CHUNK).desc()
    else:
        ordering = [F.col(c).asc() for c in order]
        chunk_order = F.col(CHUNK).asc()

    base = df if CHUNK in df.columns else df.withColumn(CHUNK, chunk)
    w = Window.partitionBy(*part).orderBy(*ordering)

    def frame(a: Agg):
        inc = inclusive if a.inclusive is None else a.inclusive
        return w.rowsBetween(Window.unboundedPreceding, 0 if inc else -1)

    local = base.select("*", *[_agg(a.kind, a.expr).over(frame(a)).alias(f"_l_{a.name}")
                               for a in aggs])

    totals = base.groupBy(*part).agg(*[_agg(a.kind, a.expr).alias(f"_t_{a.name}") for a in aggs])
    carry_frame = (Window.partitionBy(*keys).orderBy(chunk_order)
                   .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*part, *[_agg(a.kind, F.col(f"_t_{a.name}")).over(carry_frame)
                                   .alias(f"_c_{a.name}") for a in aggs])

    joined = local.join(carry, on=part, how="left")
    out = joined.select(
        *[c for c in local.columns if not c.startswith("_l_")],
        *[_combine(a.kind, F.col(f"_c_{a.name}"), F.col(f"_l_{a.name}")).alias(a.name)
          for a in aggs],
    )
    return out


def last_n(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    value: str,
    n: int,
    out: str,
) -> DataFrame:
    """For every row, the key's last ``n`` values up to and including it,
    oldest first, as an array column ``out``.

    Rows at least ``n`` deep into their chunk take the window directly; the
    first rows of a chunk are completed from the tails (last ``n - 1`` values)
    of earlier chunks, carried through the per-chunk table.
    """
    keys = list(keys)
    part = keys + [CHUNK]
    ordering = [F.col(c).asc() for c in order]
    base = df if CHUNK in df.columns else df.withColumn(CHUNK, chunk)
    w = Window.partitionBy(*part).orderBy(*ordering)
    local = base.select(
        "*",
        F.collect_list(value).over(w.rowsBetween(-(n - 1), 0)).alias("_l_recent"),
        F.row_number().over(w).alias("_l_rn"),
    )
    keep = max(n - 1, 1)
    # Tail of each chunk: its last n-1 values in order, so at most n-1 rows
    # per chunk reach the carry table.
    tw = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    tail_rows = (base.select(*part, *order, value, F.row_number().over(tw).alias("_rk"))
                     .where(F.col("_rk") <= keep))
    tails = (tail_rows.groupBy(*part)
             .agg(F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order],
                                                         F.col(value).alias("_v")))).alias("_tail")))
    tails = tails.select(*part, F.transform("_tail", lambda s: s["_v"]).alias("_tail"))
    cw = (Window.partitionBy(*keys).orderBy(F.col(CHUNK).asc())
          .rowsBetween(-keep, -1))
    carry = tails.select(*part, F.flatten(F.collect_list("_tail").over(cw)).alias("_c_recent"))
    joined = local.join(carry, on=part, how="left")
    combined = F.when(F.col("_l_rn") >= n, F.col("_l_recent")).otherwise(
        F.concat(F.coalesce(F.col("_c_recent"), F.array().cast(joined.schema["_l_recent"].dataType)),
                 F.col("_l_recent")))
    trimmed = F.slice(combined, F.greatest(F.size(combined) - (n - 1), F.lit(1)), n)
    return joined.select(*[c for c in base.columns], trimmed.alias(out))


def _carry_open_segment(chunks: DataFrame, keys: list[str], sums: list[str], kept: Sequence[str] = ()) -> DataFrame:
    """Per chunk, the open segment carried in from earlier chunks, beside the ``kept`` columns.

    ``chunks`` has, per (key, chunk): ``_has_start`` (a segment starts inside
    the chunk), ``_end_start`` and ``_end_<s>`` (the segment open at the chunk's
    end, when one starts inside it) and ``_all_<s>`` (the chunk's totals). The
    segment open when chunk c begins started in the last earlier chunk j with a
    start; its sums are j's open sums plus the totals of the chunks in between,
    taken from prefix sums. With no such chunk the segment started at the
    key's first row and carries the totals of all earlier chunks.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(CHUNK).asc())
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    with_prefix = chunks.select(
        "*", *[F.sum(f"_all_{s}").over(upto).alias(f"_pre_{s}") for s in sums])
    last = F.max(F.when(F.col("_has_start"), F.struct(
        F.col(CHUNK).alias("c"), F.col("_end_start").alias("start"),
        *[F.col(f"_end_{s}").alias(s) for s in sums],
        *[F.col(f"_pre_{s}").alias(f"pre_{s}") for s in sums]))).over(before)
    carried = with_prefix.withColumn("_j", last)
    return carried.select(
        *keys, CHUNK, *kept,
        F.col("_j.start").alias("_carry_start"),
        *[F.coalesce(F.col(f"_j.{s}") + (F.col(f"_pre_{s}") - F.col(f"_all_{s}")) - F.col(f"_j.pre_{s}"),
                     F.col(f"_pre_{s}") - F.col(f"_all_{s}"))
          .alias(f"_carry_{s}") for s in sums])


def segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    ts: str,
    compared: Column,
    breaks: Callable[[Column, Column], Column],
    value: str | None = None,
) -> DataFrame:
    """Segments in one pass: a key's rows in ``order`` start a new segment at the
    first row and wherever ``breaks(before, now)`` holds for the ``compared`` values
    of two rows in a row. Adds ``segment_start`` (time of the segment's first row),
    and ``n`` and ``total`` (rows and sum of ``value`` in the segment so far, the row
    included).

    ``ts`` is the first column of ``order``; rows that share it have equal ``compared``
    values. Within a chunk everything is local except the segment open at the
    chunk's start, which the per-chunk table carries in (see
    :func:`_carry_open_segment`); the first row of a chunk compares itself
    with the last one of the chunk before.
    """
    keys = list(keys)
    part = keys + [CHUNK]
    v = F.col(value).cast("bigint") if value else F.lit(0).cast("bigint")
    base = df.withColumns({CHUNK: chunk, "_m": F.unix_micros(ts), "_x": compared, "_v": v})
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc() for c in order])
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = (base.withColumn("_prev_x", F.lag("_x").over(w))
             .withColumn("_lcnt", F.count(F.lit(1)).over(upto))
             .withColumn("_ltot", F.sum("_v").over(upto)))
    inner_start = F.col("_prev_x").isNotNull() & breaks(F.col("_prev_x"), F.col("_x"))
    start_info = F.struct(*[F.col(c) for c in order], F.col("_m").alias("m"),
                          (F.col("_lcnt") - 1).alias("cnt_before"),
                          (F.col("_ltot") - F.col("_v")).alias("tot_before"))
    local = local.withColumn("_lstart", F.max(F.when(inner_start, start_info)).over(upto))

    chunks = local.groupBy(*part).agg(
        F.min("_m").alias("_first_m"), F.min_by("_x", "_m").alias("_first_x"), F.max_by("_x", "_m").alias("_last_x"),
        F.count(F.lit(1)).alias("_all_n"), F.sum("_v").alias("_all_total"),
        F.max(F.when(inner_start, start_info)).alias("_last_inner"))
    cw = Window.partitionBy(*keys).orderBy(F.col(CHUNK).asc())
    chunks = chunks.withColumn("_before_x", F.lag("_last_x").over(cw))
    first_starts = F.col("_before_x").isNull() | breaks(F.col("_before_x"), F.col("_first_x"))
    inner = F.col("_last_inner")
    chunks = chunks.select(
        *part, "_first_m", first_starts.alias("_first_starts"), "_all_n", "_all_total",
        (inner.isNotNull() | first_starts).alias("_has_start"),
        F.when(inner.isNotNull(), inner["m"]).otherwise(F.col("_first_m")).alias("_end_start"),
        F.when(inner.isNotNull(), F.col("_all_n") - inner["cnt_before"])
         .otherwise(F.col("_all_n")).alias("_end_n"),
        F.when(inner.isNotNull(), F.col("_all_total") - inner["tot_before"])
         .otherwise(F.col("_all_total")).alias("_end_total"))
    carry = _carry_open_segment(chunks, keys, ["n", "total"], ["_first_m", "_first_starts"])
    joined = local.join(carry, on=part, how="left")
    ls = F.col("_lstart")
    start_m = (F.when(ls.isNotNull(), ls["m"])
                .when(F.col("_first_starts"), F.col("_first_m"))
                .otherwise(F.col("_carry_start")))
    n = (F.when(ls.isNotNull(), F.col("_lcnt") - ls["cnt_before"])
          .when(F.col("_first_starts"), F.col("_lcnt"))
          .otherwise(F.col("_carry_n") + F.col("_lcnt")))
    total = (F.when(ls.isNotNull(), F.col("_ltot") - ls["tot_before"])
              .when(F.col("_first_starts"), F.col("_ltot"))
              .otherwise(F.col("_carry_total") + F.col("_ltot")))
    return joined.select(*df.columns, F.timestamp_micros(start_m).alias("segment_start"),
                         n.cast("bigint").alias("n"), total.cast("bigint").alias("total"))


def gap_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    ts: str,
    gap_us: int,
    value: str | None = None,
) -> DataFrame:
    """:func:`segments` that start after every gap of more than ``gap_us`` in ``ts``
    (exactly ``gap_us`` continues). Without ``value`` only ``segment_start`` is added."""
    out = segments(df, keys, order, chunk, ts, F.unix_micros(ts), lambda before, now: now - before > gap_us, value)
    return out if value else out.drop("n", "total")


def run_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    hit: Column,
    out: str,
) -> DataFrame:
    """In one pass, each row's position in its run of consecutive ``hit`` rows
    (1 for the first hit after a non-hit, 0 for a non-hit), per key in
    ``order``. Runs cross chunk boundaries through the per-chunk table."""
    keys = list(keys)
    part = keys + [CHUNK]
    base = df.withColumn(CHUNK, chunk).withColumn("_hit", F.coalesce(hit, F.lit(False)))
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc() for c in order])
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = (base.withColumn("_lh", F.sum(F.col("_hit").cast("bigint")).over(upto))
             .withColumn("_lmiss", F.max(F.when(~F.col("_hit"), F.col("_lh"))).over(upto)))
    chunks = local.groupBy(*part).agg(
        F.sum(F.col("_hit").cast("bigint")).alias("_all_h"),
        F.max(F.when(~F.col("_hit"), F.col("_lh"))).alias("_last_miss_h"))
    chunks = chunks.select(
        *part, "_all_h",
        F.col("_last_miss_h").isNotNull().alias("_has_start"),
        F.lit(None).cast("long").alias("_end_start"),
        (F.col("_all_h") - F.col("_last_miss_h")).alias("_end_h"))
    carry = _carry_open_segment(chunks, keys, ["h"])
    joined = local.join(carry.select(*part, "_carry_h"), on=part, how="left")
    pos = (F.when(~F.col("_hit"), F.lit(0))
            .when(F.col("_lmiss").isNotNull(), F.col("_lh") - F.col("_lmiss"))
            .otherwise(F.coalesce(F.col("_carry_h"), F.lit(0)) + F.col("_lh")))
    return joined.select(*df.columns, pos.cast("bigint").alias(out))
