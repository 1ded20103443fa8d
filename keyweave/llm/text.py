"""Text expressions and table access shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.session import shared_dir

# U+0020 and U+0009 to U+000D separate words.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[ \\t-\\r]+"


# What separates terms once A-Z are in lower case: all ASCII but letters and digits.
TERM_GAP = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the faster built-in."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def terms(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, in lower case."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), TERM_GAP), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, not once per use.

    Needed where ``body`` refers to ``value`` inside a lambda over an array.
    """
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Number of words between spaces; 0 for null, empty and blank text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return (F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit(0))
            .otherwise(F.size(F.split(trimmed, SPACE_RUN))).cast("long"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    A larger table is returned as it is and joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
