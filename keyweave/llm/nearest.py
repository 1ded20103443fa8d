"""Exact top-k search by inner product, pruned dimension block by dimension block.

Vectors are held column by column. For each query the products are summed over
one block of dimensions at a time. What the other dimensions can still add is
bounded by the remaining lengths of the two vectors, so candidates that can no
longer reach the best k are removed before the next block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyweave.llm.text import read
from keyweave.session import ship_package

DIMENSIONS = 16        # summed between two prunings
QUERIES_PER_BLOCK = 4096
VECTORS_PER_BLOCK = 4096


def _matrix(cells: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as columns; shorter ones are filled up with zeros."""
    rows = [np.asarray(v, np.int64) for v in cells.to_pylist()]
    out = np.zeros((width, len(rows)), np.int64)
    for i, row in enumerate(rows):
        out[:len(row), i] = row
    return out


def _rest(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector from every dimension block on; a row per block."""
    squares = vectors.astype(float) ** 2
    return np.sqrt(np.array([squares[d:].sum(axis=0) for d in range(0, len(vectors) + DIMENSIONS, DIMENSIONS)]))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of the ``k`` best vectors for each query."""
    width = len(vectors)
    largest = width * float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if largest < 2 ** 53:   # floating-point products are exact then, and faster
        queries, vectors = queries.astype(float), vectors.astype(float)
    query_rest, vector_rest = _rest(queries) * (1 + 1e-9), _rest(vectors)
    found = []
    for q, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        score = np.zeros(len(alive), vectors.dtype)
        for block, d in enumerate(range(0, width, DIMENSIONS)):
            part = vectors[d:d + DIMENSIONS]
            score = score + queries[d:d + DIMENSIONS, q] @ (part[:, alive] if len(alive) < len(ids) else part)
            if len(alive) > k:
                open_mass = query_rest[block + 1, q] * vector_rest[block + 1, alive]
                reached = np.partition(score - open_mass, len(alive) - k)[len(alive) - k]
                stays = score + open_mass >= reached
                alive, score = alive[stays], score[stays]
        order = np.lexsort((ids[alive], -score))[:k]
        found += [(int(query_id), int(ids[alive[i]]), int(score[i])) for i in order]
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each query with the other vectors.

    ``vectors`` has ``vec_id`` and ``cells`` (array of long); ``is_query`` selects the
    queries among them. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``. Rows without id or cells take no part; a vector is never
    compared with its own id. Scores must fit in a long.

    Queries and vectors meet in blocks of a few thousand each.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "cells").dropna()
    queries = vectors.filter(is_query)
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("cells")).alias("width"),
                       F.count_if(is_query).alias("queries")).first()
    vector_blocks = max(1, math.ceil(size["n"] / VECTORS_PER_BLOCK))
    query_blocks = max(1, math.ceil(size["queries"] / QUERIES_PER_BLOCK))
    width = size["width"] or 0

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = best_of_block(
            _matrix(queries["cells"], width), queries["vec_id"].to_numpy(),
            _matrix(vectors["cells"], width), vectors["vec_id"].to_numpy(), k)
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({name: pa.array(column, pa.int64())
                         for name, column in zip(("query_id", "vec_id", "score"), columns)})

    def blocks(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int):
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
                           ).groupBy("query_block", "vector_block")

    best = (blocks(queries, "query_block", query_blocks, "vector_block", vector_blocks)
            .cogroup(blocks(vectors, "vector_block", vector_blocks, "query_block", query_blocks))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (best.withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth, on a grid of 1/256."""
    x = lambda v: v.cast("double")
    whole = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(x(v)) < float("inf")))
    cells = F.transform("embedding", lambda v: F.floor(x(v) * 256))
    vectors = read(spark, data_dir, "embeddings").filter(whole).select("vec_id", cells.alias("cells"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
