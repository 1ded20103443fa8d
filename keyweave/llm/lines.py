"""Drop lines that many documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.text import SPACES, ascii_lower, bind, broadcast_if_small, keep, read

# Common lines up to this many are broadcast: about 16 MB of hashes.
BROADCAST_ROWS = 1_000_000


def drop_common_lines(documents: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """``doc_id`` and ``text`` without the lines found in ``min_documents`` documents.

    Lines are compared without surrounding spaces and with A-Z in lower case;
    lines shorter than ``min_length`` after that stay. Adds ``n_lines`` (before)
    and ``n_dropped``. A null text is one empty line. Each row is a document of
    its own, so ``doc_id`` should be unique.

    Only hashes travel to the counting; the texts are shuffled once, for the
    documents that hold a common line.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n", -1)
    keys = F.split(ascii_lower(text), "\n", -1)
    # A null hash marks a line that always stays.
    hashes = F.transform(keys, lambda line: F.when(
        F.length(F.btrim(line, F.lit(SPACES))) >= min_length, F.xxhash64(F.btrim(line, F.lit(SPACES)))))
    hashed = (documents.select("doc_id", F.posexplode(hashes).alias("position", "hash"))
              .filter("hash is not null"))
    common = keep(documents.select(F.explode(F.array_distinct(hashes)).alias("hash"))
                  .filter("hash is not null").groupBy("hash").count()
                  .filter(F.col("count") >= min_documents).select("hash"))
    dropped = (hashed.join(broadcast_if_small(common, BROADCAST_ROWS), "hash").groupBy("doc_id")
               .agg(F.collect_set("position").alias("_dropped")))
    kept = bind(lines, lambda all_lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "_dropped"),
        lambda position: all_lines[position]))
    return (documents.select("doc_id", "text").join(dropped, "doc_id", "left")
            .withColumn("_kept", F.when(F.col("_dropped").isNull(), text)
                        .otherwise(F.array_join(kept, "\n")))
            .select("doc_id", F.col("_kept").alias("text"),
                    F.size(lines).cast("long").alias("n_lines"),
                    F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and a digest of the text that stays."""
    return (drop_common_lines(read(spark, data_dir, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
