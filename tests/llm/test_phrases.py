"""Phrase mining against plain Python on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from compare import row_groups

from keyweave.llm.phrases import collocations, frequent_phrases
from keyweave.llm.word_index import WordIndex


def ngrams(words, n: int) -> Counter:
    return Counter(t for i in range(len(words) - n + 1) if all(t := tuple(words[i:i + n])))


def test_index_finds_all_phrases_in_both_directions():
    rng = np.random.default_rng(1)
    for size, letters in ((0, 2), (1, 2), (300, 3), (300, 40), (50, 1)):
        words = np.concatenate(([0], rng.integers(0, letters + 1, size), [0]))
        index = WordIndex(words, 4)
        for steps in ("aaa", "bbb", "aba", "bab", "bba"):
            found = index.single()
            for n, step in enumerate(steps, 2):
                found = index.add_after(found) if step == "a" else index.add_before(found)
                got = {tuple(w): c for w, c in zip(found.words.tolist(), found.count.tolist())}
                assert got == ngrams(words.tolist(), n) and len(got) == len(found.words)


def brute_force(rows, min_count: int, limit: int):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        kept = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        inside = Counter()
        for p in kept:
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    inside[p[i:i + m]] = max(inside[p[i:i + m]], f[p])
        found = []
        for p in kept:
            if 100 * inside[p] >= 80 * f[p]:
                continue
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:limit], 1)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    rng = random.Random(7)
    words = ["the", "The", "of", "New", "York", "é", "É", "😀", "a\x0bb", "x y", "\x00", "z", "dog", "cat", " "]
    rows = []
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", " - "]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "en", "en", "fr", None]), text + rng.choice(["", " one two three four five"])))
    return rows + [("en", None), ("de", ""), (None, None), ("fr", " . "), ("en", "over and over " * 3000)]


@pytest.mark.parametrize("shard_words, limit", [(500, 2000), (10_000_000, 7)])
def test_collocations_match_brute_force(spark, shard_words, limit):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, word string, n int").repartition(4)
    found = collocations(documents, min_count=5, limit=limit, shard_words=shard_words)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5, limit)


def test_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations(empty).count() == 0
    assert collocations(spark.createDataFrame([("en", "one two")], empty.schema)).count() == 0


def test_tasks_hold_one_shard_at_a_time(spark):
    """Parquet keeps a row group in memory, so the shards of a task must not share one."""
    rows = [(f"language {i % 20}", "some words that come again") for i in range(100)]
    frequent_phrases(spark.createDataFrame(rows, "lang string, text string").coalesce(1), 2)
    for table in ("word_shards", "word_pairs"):
        written = row_groups(spark, table)
        assert max(rows for rows, _ in written) > 1
        assert all(rows == groups for rows, groups in written if rows)
