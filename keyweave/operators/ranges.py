"""Time-range windows per key that stay parallel when one key is hot.

A window such as "sum over the key's rows in (t - 10 s, t]" only ever looks a
bounded span back. Rows are cut into time chunks per key; each row is also
copied into the next chunk when it lies within the halo (the span, or twice it
when a value computed over the span is itself looked back at) before that
chunk's start. Each ``(key, chunk)`` then runs its range window on its own and
keeps only its home rows. Chunks are bounded, so no task holds a key's history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MICROS = "_m"
HOME = "_home"
HALO_CHUNK = "_hchunk"

# A chunk of 2^32 microseconds is about 71.6 minutes.
DEFAULT_WIDTH_US = 1 << 32


def with_halo(df: DataFrame, ts: str, halo_us: int, width_us: int = DEFAULT_WIDTH_US) -> DataFrame:
    """Rows tagged with their home chunk, plus a copy in the next chunk for rows
    within ``halo_us`` of its start. Adds ``_m`` (epoch micros), ``_home`` and
    ``_hchunk``."""
    if halo_us >= width_us:
        raise ValueError("halo must be shorter than the chunk width")
    m = F.unix_micros(F.col(ts))
    home = F.floor(m / F.lit(width_us))
    in_next = m >= (home + 1) * F.lit(width_us) - F.lit(halo_us)
    chunks = F.when(in_next, F.array(home, home + 1)).otherwise(F.array(home))
    return (df.withColumn(MICROS, m).withColumn(HOME, home)
              .withColumn(HALO_CHUNK, F.explode(chunks)))


def halo_window(keys: Sequence[str], order: Sequence[str] = (MICROS,)) -> WindowSpec:
    return Window.partitionBy(*keys, HALO_CHUNK).orderBy(*[F.col(c) for c in order])


def home_rows(df: DataFrame) -> DataFrame:
    """Keep each row once: in its home chunk."""
    return df.where(F.col(HALO_CHUNK) == F.col(HOME)).drop(HALO_CHUNK, HOME, MICROS)


def range_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    span_us: int,
    columns: Callable[[WindowSpec], list[Column]],
    width_us: int = DEFAULT_WIDTH_US,
) -> DataFrame:
    """Add the columns built by ``columns(w)`` where ``w`` is the key's window
    over ``(t - span, t]`` (rows with an equal time included)."""
    h = with_halo(df, ts, span_us, width_us)
    w = halo_window(keys).rangeBetween(-(span_us - 1), 0)
    return home_rows(h.select("*", *columns(w)))
