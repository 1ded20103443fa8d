"""Tokenizing expressions for text lines.

All are Column expressions evaluated in the JVM, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separators of a token: space, tab, line feed, vertical tab, form feed and
# carriage return (the set Java's \s matches). U+00A0 and U+3000 are not
# separators and stay inside tokens.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
NON_WHITESPACE = "[^ \\t\\n\\x0B\\f\\r]"


def tokens(value: Column) -> Column:
    """Non-empty tokens of a line, in order; case and punctuation are kept."""
    return F.filter(F.split(value, WHITESPACE_RUN, -1), lambda x: x != "")


def raw_pieces(value: Column) -> Column:
    """Pieces of a line cut at separator runs, with no empty check.

    Matches the classic ``String.split(regex)`` contract: a leading run gives an
    empty first piece, trailing runs give nothing, an empty value gives one
    empty piece and a blank value none. Interior pieces are never empty because
    runs are maximal, so only the ends need care.
    """
    parts = F.split(value, WHITESPACE_RUN, -1)
    has_text = value.rlike(NON_WHITESPACE)
    keep_leading_empty = (value == F.lit("")) | has_text
    return F.filter(parts, lambda x, i: (x != "") | ((i == 0) & keep_leading_empty))


def explode_tokens(df, value_col: str = "value", token_col: str = "token",
                   position_col: str = "position"):
    """One row per token occurrence with its 1-based position in the line."""
    return (df.select("*", F.posexplode(tokens(F.col(value_col))).alias("_pos", token_col))
              .withColumn(position_col, (F.col("_pos") + 1).cast("int"))
              .drop("_pos"))
