"""Place rows on shards by descending a weighted tree of regions, racks and shards.

At every level the row draws one value per child from a hash of its key and the
child's name, scaled by the child's weight, and follows the smallest draw. A
child's draw depends on nothing but the key, its name and its weight, so when a
subtree's weight changes, rows move only into or out of that subtree. A shard
added in a region of its own therefore takes rows only into itself. (A shard
added to an old rack also raises the weight of its region, which then draws rows
for its other shards too.)
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.prefix import total_before
from keyweave.llm.text import read


class Shard(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def uniform_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """Equal shards in racks of ``per_rack``, and racks in regions."""
    return [Shard(f"region{s // (per_rack * racks_per_region)}", f"rack{s // per_rack}", s)
            for s in range(shards)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard that ``key`` belongs to. A null key is a key like any other."""
    if not tree or any(s.weight <= 0 for s in tree):
        raise ValueError("the tree needs at least one shard, all of positive weight")
    children: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for s in tree:
        rack = f"{s.region}/{s.rack}"
        for parent, child in (("", s.region), (s.region, rack), (rack, str(s.shard))):
            children[parent][child] += s.weight
    tables = F.create_map(*[x for parent, weights in children.items() for x in (
        F.lit(parent),
        F.array(*[F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight"))
                  for c, w in weights.items()]))])
    node = F.lit("")
    for level in ("region", "rack", "shard"):
        node = F.array_min(F.transform(tables[node], lambda c, level=level: F.struct(
            (-F.log(_uniform(F.xxhash64(key, key.isNull(), F.lit(level), c["name"]))) / c["weight"]).alias("draw"),
            c["name"].alias("name"))))["name"]
    return node.cast("int")


def _uniform(hashed: Column) -> Column:
    """A number above 0 and below 1 from a 64-bit hash."""
    return (F.shiftrightunsigned(hashed, 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def number_slots(df: DataFrame, shard: str, order: list[str]) -> DataFrame:
    """Add ``slot``, counting the rows of each shard from 0 without gaps."""
    return (total_before(df.withColumn("_one", F.lit(1)), shard, "_one", order, "slot")
            .withColumn("slot", F.col("slot").cast("long")).drop("_one"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 16 shards, with the shard each would have among 17."""
    text = F.col("text")
    tree = uniform_tree(16)
    rows = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), uniform_tree(17)).alias("grown_shard"))
    return (number_slots(rows, "shard", ["doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
