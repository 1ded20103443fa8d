"""Group near-duplicate documents by MinHash with tensored bands.

A document is the set of its five-word shingles. Banding needs many table keys,
each made of several minhashes. Here a small collection of half keys is computed,
and every pair of half keys forms a table key: 12 half keys of two minhashes give
66 tables from 24 minhashes. Two documents meet if any two half keys agree, which
at a similarity of 0.75 fails for one pair in about 1,200.

Documents that meet form clusters, and within a cluster full shingle sets are
compared. A large cluster is cut into blocks, compared two at a time as matrices;
a comparison returns who belongs together, never pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.components import components
from keyweave.llm.hashing import mix, text_groups, words_by_text
from keyweave.llm.text import broadcast_if_small, keep, read
from keyweave.session import ship_package

SHINGLE = 5
HALF_KEYS = 12
HASHES = 2
BLOCK = 400        # documents of a cluster in one block
COLUMNS = 8192     # shingles compared at a time
# Ids up to this many are broadcast: about 30 MB.
BROADCAST_ROWS = 1_000_000
_SEEDS = mix(np.arange(1, HALF_KEYS * HASHES + 1, dtype=np.uint64))[:, None]


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    hashes, bounds = words_by_text(texts)
    for first, last in zip(bounds[:-1], bounds[1:]):
        words = hashes[first:last]
        width = min(SHINGLE, len(words))
        if not width:
            yield words
            continue
        shingles = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            shingles = mix(shingles + words[i:len(words) - width + 1 + i])
        yield np.unique(shingles)


def _half_keys(shingles: np.ndarray) -> list[int]:
    smallest = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1 << 14):
        part = shingles[start:start + (1 << 14)]
        np.minimum(smallest, ((part ^ _SEEDS) * (_SEEDS | np.uint64(1))).min(axis=1), out=smallest)
    pairs = mix(smallest).reshape(HALF_KEYS, HASHES)
    return mix(pairs[:, 0] * np.uint64(3) + pairs[:, 1]).view(np.int64).tolist()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, group in text_groups(batch):
            sets = list(shingle_sets(group))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                                    for s in sets], pa.binary()),
                "half_keys": pa.array([_half_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            })


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, group in text_groups(batch):
            yield pa.RecordBatch.from_pydict({
                "id": part.column("doc_id"), "cluster": part.column("cluster"), "blocks": part.column("blocks"),
                "shingles": pa.array([s.view(np.int64) for s in shingle_sets(group)], pa.list_(pa.int64())),
            })


def _together(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first one that it reaches over similar sets."""
    sizes = np.array([len(s) for s in sets])
    distinct, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = uses[column] > 1       # others are in no intersection
    row, column = row[common], (np.cumsum(uses > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        i, j = np.searchsorted(column, (start, start + COLUMNS))
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[i:j], column[i:j] - start] = 1
        shared += part @ part.T
    similar = 100.0 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared.astype(float))
    first = np.full(len(sets), -1)
    for i in range(len(sets)):
        found = np.arange(len(sets)) == i if first[i] < 0 else np.zeros(len(sets), bool)
        while found.any():
            first[found] = i
            found = similar[found].any(axis=0) & (first < 0)
    return first


def _links(percent: int):
    """Links each document of a task to the first of its cluster that it reaches."""
    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("cluster", "ascending"), ("id", "ascending")])
        ids, cluster = rows["id"].to_numpy(), rows["cluster"].to_numpy()
        sets = [np.asarray(s.values) for s in rows["shingles"]]
        bounds = np.flatnonzero(np.diff(cluster, prepend=cluster[0] - 1, append=cluster[-1] + 1))
        root = np.concatenate([i + _together(sets[i:j], percent) for i, j in zip(bounds[:-1], bounds[1:])])
        linked = root != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})
    return link


def _clusters(nodes: DataFrame) -> DataFrame:
    """``a`` and ``root`` of nodes that may have similar ones, the root left out.

    All nodes of a table bucket, however many, are tied to its smallest id. So any two
    that meet in a table are in one cluster, where their full sets are compared.
    """
    half = F.col("half_keys")
    keys = nodes.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(i * HALF_KEYS + j), half[i], half[j])
        for i, j in combinations(range(HALF_KEYS), 2)])).alias("key"))
    buckets = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    return components(keys.join(buckets, "key").select(F.col("id").alias("a"), F.col("low").alias("b")))


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if ``percent`` of their joint shingles are common to both;
    ``component_id`` is the smallest ``doc_id`` reachable over links. A text without
    words is linked with nothing. Rows that share a ``doc_id`` should be equal; rows
    without one come back with a null component.

    Equal sets are one node from the start, so thousands of copies cost no more
    than one document.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    summaries = keep(texts.mapInArrow(
        _summaries, "doc_id long, n_shingles long, set_id binary, half_keys array<long>"))
    nodes = keep(summaries.filter("set_id is not null and doc_id is not null").groupBy("set_id")
                 .agg(F.min("doc_id").alias("id"), F.first("half_keys").alias("half_keys")))

    tied = _clusters(nodes).select(F.col("a").alias("doc_id"), F.col("root").alias("cluster"))
    tied = tied.unionByName(tied.select(F.col("cluster").alias("doc_id"), "cluster").distinct())
    sizes = tied.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    tied = keep(tied.join(sizes, "cluster"))
    tasks = F.lit(tied.count() // BLOCK + 1)
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # Small clusters share tasks; a large one has a task for every two of its blocks.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), tasks)).otherwise(
        F.xxhash64("cluster", F.least(block, "other"), F.greatest(block, "other")))
    links = (texts.join(broadcast_if_small(tied, BROADCAST_ROWS), "doc_id")
             .mapInArrow(_full_sets, "id long, cluster long, blocks int, shingles array<long>")
             .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("id", "cluster", "shingles", task.alias("task"))
             .groupBy("task").applyInArrow(_links(percent), "a long, b long"))

    members = nodes.join(components(links).withColumnRenamed("a", "id"), "id", "left").select(
        "set_id", F.coalesce("root", "id").alias("component_id"))
    return (summaries.join(members, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; one document of each group is kept."""
    return near_duplicates(read(spark, data_dir, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
