"""Find phrases whose words stand together more often than their parts suggest.

Texts are read in shards, one language each, and every shard has an index of its words
(:mod:`keyweave.llm.word_index`). Counts are summed across shards in three rounds: words,
then pairs, then phrases of three and four words. Each round only looks at what can still
be frequent: a phrase is no more frequent than the words and pairs in it. So counts are
exact, and most rare phrases never leave their shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyweave.llm.hashing import text_groups
from keyweave.llm.prefix import total_before
from keyweave.llm.text import read
from keyweave.llm.word_index import WordIndex
from keyweave.session import ship_package, stage

SHARD_WORDS = 1_000_000
STEP_BYTES = 2 << 20
BREAK = "."      # stands between pieces; no word contains it


def words_of(texts: pa.Array) -> pa.Array:
    """All words in order, A-Z in lower case, with :data:`BREAK` after each piece and text."""
    marked = pc.replace_substring_regex(pc.ascii_lower(texts), pattern="[.,;:!?\\n-\\r]+", replacement=f"\t{BREAK}\t")
    ended = pc.binary_join_element_wise(marked, pa.scalar(BREAK), pa.scalar("\t"))
    words = pc.list_flatten(pc.split_pattern_regex(ended, pattern="[ \\t]+"))
    return words.filter(pc.not_equal(words, ""))


SHARD = "shard string, lang string, words array<struct<word: string, n: long>>, sequence array<int>"


def _row(columns: dict[str, pa.Array | str]) -> pa.RecordBatch:
    """One row: strings as they are, arrays as lists."""
    return pa.RecordBatch.from_pydict({k: pa.array([v]) if isinstance(v, str) else pa.ListArray.from_arrays(
        pa.array([0, len(v)], pa.int32()), v) for k, v in columns.items()})


def _shards(shard_words: int):
    """Number the words of each shard from 1, and count them."""
    def pack(lang: str, parts: list[pa.Array], number: int) -> pa.RecordBatch:
        coded = pa.concat_arrays([pa.array([BREAK]), *parts]).dictionary_encode()    # so that a break is 0
        sequence = coded.indices.to_numpy()
        counts = np.bincount(sequence, minlength=len(coded.dictionary))[1:]
        return _row({"shard": f"{TaskContext.get().partitionId()}-{number}", "lang": lang, "words": pa.StructArray.from_arrays(
            [coded.dictionary[1:], pa.array(counts, pa.int64())], ["word", "n"]), "sequence": pa.array(sequence, pa.int32())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[pa.Array]] = {}
        made = 0
        for batch in batches:
            for part, _ in text_groups(batch, STEP_BYTES):
                langs = part.column("lang")
                for lang in langs.unique().to_pylist():
                    parts = waiting.setdefault(lang, [])
                    parts.append(words_of(part.column("text").filter(pc.equal(langs, lang)).cast(pa.string())))
                    if sum(map(len, parts)) >= shard_words:
                        yield pack(lang, waiting.pop(lang), made)
                        made += 1
        for number, (lang, parts) in enumerate(waiting.items(), made):
            yield pack(lang, parts, number)
    return run


def _without_gaps(sequence: np.ndarray) -> np.ndarray:
    """The sequence with one 0 between pieces, at its start and at its end."""
    sequence = np.pad(sequence, 1)
    return sequence[np.concatenate(([True], (sequence[1:] > 0) | (sequence[:-1] > 0)))]


FREQUENT_WORDS = "shard string, ids array<long>, sequence array<int>, pairs array<struct<pair: long, n: long>>"


def _count_pairs(shard: pa.Table, answers: pa.Table) -> pa.Table:
    """Keep the frequent words of a shard, numbered anew, and count all pairs of them."""
    answers = answers.sort_by("place")
    ids, sequence = answers["id"].to_numpy(), pc.list_flatten(shard["sequence"]).to_numpy()
    number = np.zeros(sequence.max(initial=0) + 1, np.int32)
    number[answers["place"].to_numpy() + 1] = np.arange(1, len(ids) + 1)
    sequence = _without_gaps(number[sequence])
    index = WordIndex(sequence, 2)
    pairs = index.add_after(index.single())
    named = ids[pairs.words - 1]
    return pa.Table.from_batches([_row({
        "shard": shard["shard"][0].as_py(), "ids": pa.array(ids, pa.int64()), "sequence": pa.array(sequence, pa.int32()),
        "pairs": pa.StructArray.from_arrays([pa.array(named[:, 0] << 32 | named[:, 1]), pa.array(pairs.count, pa.int64())],
                                            ["pair", "n"])})])


def _only_pairs(sequence: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Break a sequence after each word whose pair with the next one is rare, and leave out words
    without any frequent pair. ``places`` are those of the frequent pairs among all, in order."""
    pair = sequence[:-1] * (sequence.max(initial=0) + 1) + sequence[1:]
    real = (sequence[:-1] > 0) & (sequence[1:] > 0)
    linked = np.isin(pair, np.unique(pair[real])[places]) & real
    apart = np.zeros((len(sequence), 2), np.int32)
    apart[:, 0] = sequence * (np.append(linked, False) | np.insert(linked, 0, False))
    return _without_gaps(apart[np.column_stack((np.ones(len(sequence), bool), np.append(~linked, True)))])


def _count_longer(shard: pa.Table, answers: pa.Table) -> pa.Table:
    """Count the phrases of three and four words that consist of frequent pairs."""
    ids = pc.list_flatten(shard["ids"]).to_numpy()
    sequence = pc.list_flatten(shard["sequence"]).to_numpy().astype(np.int64)
    index = WordIndex(_only_pairs(sequence, answers["place"].to_numpy()), 4)
    three = index.add_before(index.add_after(index.single()))
    four = index.add_after(three)
    named = ids[np.concatenate((np.column_stack((three.words, np.ones(len(three.words), np.int64))), four.words)) - 1]
    named[:len(three.words), 3] = 0
    return pa.table({"first": named[:, 0] << 32 | named[:, 1], "second": named[:, 2] << 32 | named[:, 3],
                     "n": np.concatenate((three.count, four.count))})


def frequent_phrases(documents: DataFrame, min_count: int, shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts of all words and phrases of up to four words with at least ``min_count`` places.

    Returns ``phrases`` (``ids``, the numbers of the words, and ``f``), ``words`` (``id``, ``lang``,
    ``word``) and ``sizes`` (``lang``, ``n``, all its words).
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    shards = stage(texts.mapInArrow(_shards(shard_words), SHARD), "word_shards", large_rows=True)
    seen = shards.select(F.col("shard").alias("asking"), "lang", F.posexplode("words").alias("place", "_w")) \
        .select("asking", "lang", "place", "_w.*")
    sizes = seen.groupBy("lang").agg(F.sum("n").alias("n"))
    common = stage(seen.groupBy("lang", "word").agg(F.sum("n").alias("f")).filter(F.col("f") >= min_count), "frequent_words")
    words = stage(total_before(common.withColumns({"_all": F.lit(0), "_one": F.lit(1)}), "_all", "_one", ["lang", "word"], "_n")
                  .select((F.col("_n") + 1).cast("long").alias("id"), "lang", "word", "f"), "numbered_words")
    answers = seen.join(words, ["lang", "word"]).select("asking", "place", "id")
    pairs = stage(shards.select("shard", "sequence").groupBy("shard").cogroup(answers.groupBy("asking"))
                  .applyInArrow(_count_pairs, FREQUENT_WORDS), "word_pairs", large_rows=True)

    # One shuffle both sums the pairs and tells each shard which of its own are frequent.
    total = F.sum("n").over(Window.partitionBy("pair"))
    known = stage(pairs.select(F.col("shard").alias("asking"), F.posexplode("pairs").alias("place", "_p"))
                  .select("asking", "place", "_p.*").withColumn("f", total).filter(F.col("f") >= min_count), "frequent_pairs")
    longer = (pairs.drop("pairs").groupBy("shard").cogroup(known.select("asking", "place").groupBy("asking"))
              .applyInArrow(_count_longer, "first long, second long, n long")
              .groupBy("first", "second").agg(F.sum("n").alias("f")).filter(F.col("f") >= min_count))
    both = lambda pair: [F.shiftright(pair, 32), F.col(pair).bitwiseAND(F.lit(0xFFFFFFFF))]
    phrases = (words.select(F.array("id").alias("ids"), "f")
               .unionByName(known.groupBy("pair").agg(F.max("f").alias("f")).select(F.array(*both("pair")).alias("ids"), "f"))
               .unionByName(longer.select(F.array_remove(F.array(*both("first"), *both("second")), F.lit(0).cast("long")).alias("ids"), "f")))
    return stage(phrases, "phrase_counts"), words, sizes


def _exact(n: Column) -> Column:
    return n.cast("decimal(38,0)")


def collocations(documents: DataFrame, min_count: int = 30, limit: int = 2000, absorbed_pct: int = 80,
                 scale: int = 2_000_000, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The strongest phrases of two to four words of each language in ``documents`` (``lang``, ``text``).

    Words are split at spaces and tabs, and phrases don't span ``.,;:!?`` or line ends. A phrase
    with ``a`` places is cut where its two parts, with ``l`` and ``r`` places, hold together
    least: its score is floor(scale * a / (l + r)). Phrases go that lie in a longer one which has
    at least ``absorbed_pct`` percent of their places. Returns the first ``limit`` of each language:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language), ``score``.
    Null texts have no words, and a null language is ``und``.
    """
    counts, words, sizes = frequent_phrases(documents, min_count, shard_words)
    phrases = counts.filter(F.size("ids") > 1)
    part = lambda name: counts.select(F.col("ids").alias(f"_{name}"), F.col("f").alias(name))
    cuts = (phrases.select("ids", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
            .withColumns({"_l": F.slice("ids", F.lit(1), F.col("k")), "_r": F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k"))})
            .join(part("l"), "_l").join(part("r"), "_r")
            .withColumns({"_n": _exact(F.lit(scale)) * F.col("a").cast("decimal(20,0)"), "_d": F.col("l") + F.col("r")})
            .withColumn("score", F.expr("_n div _d")))
    scored = (cuts.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
              .select("ids", "a", "_cut.l", "_cut.r", "_cut.score"))
    # Every shorter phrase inside a longer one, with the places of the longer one.
    inside = F.array_distinct(F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), m -> transform(sequence(1, size(ids) - m + 1), i -> slice(ids, i, m))))"))
    longest = (phrases.filter(F.size("ids") > 2).select(F.explode(inside).alias("ids"), "f")
               .groupBy("ids").agg(F.max("f").alias("_longer")))
    left = (scored.join(longest, "ids", "left")
            .filter(F.col("_longer").isNull() | (_exact(F.col("_longer")) * 100 < _exact(F.col("a")) * absorbed_pct))
            .join(words.select(F.col("id").alias("_first"), "lang"), F.col("ids")[0] == F.col("_first")))
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    top = stage(left.withColumn("_rank", F.rank().over(by_score)).filter(F.col("_rank") <= limit)
                .select("lang", "ids", "a", "l", "r", "score"), "top_phrases")
    spelled = (top.select("ids", F.posexplode("ids").alias("_at", "id")).join(words.select("id", "word"), "id")
               .groupBy("ids").agg(F.array_sort(F.collect_list(F.struct("_at", "word"))).alias("_words"))
               .select("ids", F.array_join(F.col("_words.word"), " ").alias("phrase")))
    ranked = (top.join(spelled, "ids").withColumn("rank", F.row_number().over(by_score.orderBy(
        F.desc("score"), F.desc("a"), "phrase")).cast("long")).filter(F.col("rank") <= limit))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(read(spark, data_dir, "documents"))
