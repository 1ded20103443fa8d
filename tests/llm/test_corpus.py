"""Corpus operators against plain Python on small rows that the tests build."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyweave.llm import (decontamination, language, language_model, licenses, lines, mixing,
                          near_duplicates, nearest, quality, sharding)
from keyweave.llm.hashing import word_hashes
from keyweave.llm.sample import per_label

# Columns that no operator should mistake for its own.
SCHEMA = ("doc_id long, text string, lang string, source string, hash string, position string, "
          "size string, window string, count string, key string, id string")


def sentence(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(n))


def texts() -> list[tuple]:
    """Made-up documents: copies, near copies, and rows that are empty, odd or repeated."""
    rng = random.Random(5)
    base = [sentence(rng, 60) for _ in range(6)]
    rows: list[tuple] = [(i, base[i % 6] if i < 12 else sentence(rng, 40)) for i in range(30)]
    for i in range(30, 45):
        words = base[i % 3].split()
        words[rng.randrange(60)] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(50, None), (51, ""), (52, " \t\n "), (53, "Word"), (54, "one two three"), (55, "ONE two\nthree"),
             (56, sentence(rng, 30_000)), (57, "Été là\n\nÉTÉ là"), (58, "12 34 !!"), (58, "12 34 !!"),
             (None, "a row without an id"), (None, None)]
    return rows


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "xx" if n % 2 else None, None if n % 5 == 0 else f"s{n % 3}", *["clash"] * 7)
            for n, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def as_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_word_hashes_tell_words_apart_across_blocks(monkeypatch):
    text = sentence(random.Random(1), 3000, "abcAB").encode()
    hashes, starts = word_hashes(text)
    assert len(hashes) == len(text.split()) and len(set(hashes)) == len(set(text.lower().split()))
    monkeypatch.setattr("keyweave.llm.hashing.BLOCK", 100)
    assert (word_hashes(text)[0] == hashes).all()


def test_near_duplicates_match_all_pairs(odd, empty):
    sets = {}
    for i, t in texts():
        w = as_words(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets if i is not None}
    for _ in range(5):
        for a in root:
            for b in root:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(odd).collect()
    assert len(found) == len(texts())
    for r in found:
        assert r["component_id"] == root.get(r["doc_id"])
        assert r["doc_id"] is None or r["n_shingles"] == len(sets[r["doc_id"]])
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_cluster_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rng = random.Random(2)
    base = sentence(rng, 80).split()
    rows = []
    for i in range(40):
        words = list(base)
        words[2 * i] = f"edit{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_all_nodes_of_a_large_bucket_meet(spark):
    """Twenty nodes that agree in two half keys only, so that they meet in a single table."""
    rows = [(i, [7, 8, *(100 * i + k for k in range(near_duplicates.HALF_KEYS - 2))]) for i in range(1, 21)]
    found = near_duplicates._clusters(spark.createDataFrame(rows, "id long, half_keys array<long>")).collect()
    assert {(r["a"], r["root"]) for r in found} == {(i, 1) for i in range(2, 21)}


def test_common_lines_are_dropped(spark, odd, empty):
    rows = [(i, f"own {i}\n Shared Line\t\n\nend {i % 2}") for i in range(6)] + [(6, None), (7, ""), (8, "SHARED line")]
    found = {r["doc_id"]: r for r in lines.drop_common_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), min_documents=4).collect()}
    assert found[0]["text"] == "own 0\n\nend 0" and (found[0]["n_lines"], found[0]["n_dropped"]) == (4, 1)
    assert (found[8]["text"], found[8]["n_dropped"]) == ("", 1)
    assert [(found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) for i in (6, 7)] == [("", 1, 0)] * 2
    assert lines.drop_common_lines(odd).count() == len(texts())
    assert lines.drop_common_lines(empty).count() == 0


def test_shards_grow_only_into_the_new_one(spark, odd, empty):
    key = F.col("id")
    rows = spark.range(4000).select("id", sharding.shard_of(key, sharding.uniform_tree(16)).alias("old"),
                                    sharding.shard_of(key, sharding.uniform_tree(17)).alias("new")).collect()
    assert {r["new"] for r in rows if r["old"] != r["new"]} == {16}
    assert min(Counter(r["old"] for r in rows).values()) > 150
    heavy = [s._replace(weight=3.0) if s.shard == 5 else s for s in sharding.uniform_tree(16)]
    moved = spark.range(4000).select(sharding.shard_of(key, sharding.uniform_tree(16)).alias("old"),
                                     sharding.shard_of(key, heavy).alias("new")).filter("old != new").collect()
    assert moved and {r["new"] // 8 for r in moved} == {0}     # into the region that became heavier
    for table, n in ((odd, len(texts())), (empty, 0)):
        placed = table.select("doc_id", sharding.shard_of(F.col("doc_id"), sharding.uniform_tree(3)).alias("shard"))
        slots = sharding.number_slots(placed, "shard", ["doc_id"]).collect()
        assert len(slots) == n
        for s in range(3):
            mine = sorted(r["slot"] for r in slots if r["shard"] == s)
            assert mine == list(range(len(mine)))


def test_running_totals_over_many_chunks(spark):
    from keyweave.llm.prefix import total_before

    rows = spark.range(500).selectExpr("id", "if(id % 3 = 0, null, 'a') g", "id % 7 v")
    found = total_before(rows, "g", "v", ["id"], "before", rows_per_chunk=20).collect()
    for group in (None, "a"):
        mine = sorted((r["before"], r["v"]) for r in found if r["g"] == group)
        total = 0
        for before, v in sorted(mine, key=lambda x: (x[0], x[1] > 0)):
            assert before == total
            total += v


def test_mix_meets_targets(spark, odd, empty):
    plan = mixing.plan_mix(mixing.sizes(odd)).collect()
    total = {}
    for r in plan:
        total.setdefault(r["source"], [0, 0, r["target"], r["source_size"]])
        total[r["source"]][0] += r["size"]
        total[r["source"]][1] += r["taken"]
        assert r["taken"] == r["size"] * len(r["positions"]) and r["taken"] <= 2 * r["size"]
        assert all(0 <= p <= 1 for p in r["positions"])
    assert sum(t[2] for t in total.values()) == pytest.approx(1.5 * sum(t[0] for t in total.values()))
    weights = dict(zip(sorted(total, key=lambda s: (s is None, s)), (3, 1, 2, 3)))
    level = {s: t[2] / weights[s] for s, t in total.items() if t[2] < 2 * t[3] - 1e-6}
    assert max(level.values()) == pytest.approx(min(level.values()))     # the rest is shared by weight
    for s, (size, taken, target, source_size) in total.items():
        assert size == source_size
        assert abs(taken - target) <= max(r["size"] for r in plan if r["source"] == s) / 2 + 1
    assert mixing.plan_mix(mixing.sizes(empty)).count() == 0
    order = mixing.in_training_order(odd, mixing.plan_mix(mixing.sizes(odd)))
    assert order.columns == odd.columns


def test_document_mix_is_in_training_order(spark, odd, tmp_path):
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    mix = mixing.document_mix(spark, str(tmp_path)).collect()
    first = [min(r["positions"], default=math.inf) for r in mix]
    assert len(mix) == odd.count() and len(set(first)) > 5
    assert first == sorted(first)


def test_moment_inverts_the_schedule(spark):
    for trend in (-0.5, 0.0, 0.5, 1.0):
        t = spark.range(1, 10).select(mixing.moment(F.col("id") * 10, F.lit(100), F.lit(trend)).alias("t")).collect()
        assert [100 * (r["t"] + trend * (r["t"] ** 2 - r["t"])) for r in t] == pytest.approx(list(range(10, 100, 10)))


def test_leaks_survive_replaced_words(spark, odd, empty):
    rng = random.Random(9)
    item = sentence(rng, 24).split()
    changed = list(item)
    changed[5] = changed[17] = "other"
    inside = lambda words: f"{sentence(rng, 31)}. {' '.join(words).upper()}! {sentence(rng, 20)}"
    docs = spark.createDataFrame([(1, inside(item)), (2, inside(changed)), (3, inside(item[4:19])), (4, inside(item[:8])),
                                  (5, sentence(rng, 90)), (6, None), (7, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, "too short"), (None, "no id")],
                                  "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.leaked_passages(docs, bench).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1]["item_id"], found[1]["matched_words"], found[1]["first_word"]) == (10, 24, 31)
    assert found[2]["matched_words"] == 22
    assert decontamination.leaked_passages(odd, bench).count() == 0
    assert decontamination.leaked_passages(empty, bench).count() == 0


def test_short_benchmark_texts_are_found_at_any_place(spark):
    rng = random.Random(10)
    item = sentence(rng, 9)
    docs = spark.createDataFrame([(i, f"{sentence(rng, i)} {item} {sentence(rng, 20)}") for i in range(1, 8)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = decontamination.leaked_passages(docs, bench).collect()
    assert {(r["doc_id"], r["first_word"], r["matched_words"]) for r in found} == {(i, i, 9) for i in range(1, 8)}


def test_short_copies_with_replaced_words_are_found_at_any_place(spark):
    rng = random.Random(12)
    items = {n: sentence(rng, n).split() for n in (15, 16, 18)}
    rows, expected = [], set()
    for n, replaced in ((15, (4, 9)), (16, (5, 10)), (16, (4, 8, 12)), (18, (4, 9, 13))):
        copy = ["other" if i in replaced else word for i, word in enumerate(items[n])]
        for before in range(8):
            expected.add((len(rows), n, before, n - len(replaced)))
            rows.append((len(rows), " ".join([sentence(rng, before), *copy, sentence(rng, 9)])))
    bench = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = decontamination.leaked_passages(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"], r["matched_words"]) for r in found} == expected


def test_license_phrases_and_templates(spark, odd, empty):
    rng = random.Random(4)
    phrases = {label: p.split() for label, p in licenses.PHRASES.items()}
    vocabulary = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "x"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 120)))) for i in range(40)]
    rows += [(90, "Released under\nthe MIT license."), (91, None), (92, "CC-BY"), (93, "It is under the license")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        words = re.findall("[0-9a-z]+", (text or "").lower())
        places = sorted((label, at) for label, p in phrases.items() for at in range(len(words)) if words[at:at + len(p)] == p)
        assert sorted(map(tuple, found[i]["places"] or [])) == places
        assert (found[i]["base_labels"] or []) == sorted({p[0] for p in places}) and found[i]["n_words"] == len(words)
    assert found[90]["labels"] == ["mit"] and found[93]["labels"] is None
    assert licenses.scan_licenses(odd.filter("doc_id != 58")).count() == len(texts()) - 4
    assert licenses.scan_licenses(empty).count() == 0


def test_neighbouring_licenses_are_told_apart(spark):
    notices = {
        "Released under the MIT license": ["mit"], "It is released under MIT license terms": ["mit"],
        "Released under the BSD license": [], "Released under the ISC license": [],
        "Licensed under CC BY-NC 4.0": ["cc-by-nc-4.0"], "Licensed under CC BY 4.0": [],
        "Licensed under CC BY-NC 3.0": [], "Licensed under CC BY-NC-SA 4.0": [],
        "GNU General Public License, version 3": ["gpl-3.0"], "the General Public License version 3 of GNU": ["gpl-3.0"],
        "GNU General Public License version 2": [], "GNU Lesser General Public License version 3": [],
        "GNU Affero General Public License version 3": [],
        "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.0": [], "Licensed under the Mozilla License, Version 2.0": [],
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r["doc_id"]: set(r["labels"] or []) - set(licenses.PHRASES) for r in licenses.scan_licenses(docs).collect()}
    assert {text: sorted(found[i]) for i, text in enumerate(notices)} == notices


def test_full_license_texts_are_found(spark):
    rng = random.Random(6)
    full = {"mit": licenses.MIT_TEXT, "bsd": licenses.BSD_TEXT, "apache-2.0": licenses.APACHE_HEADER}
    rows, expected = [], {}
    for label, text in full.items():
        for before in (0, 150, 333):
            words = text.split()
            words[7] = words[30] = "changed"
            expected[len(rows)] = [label]
            rows.append((len(rows), f"{sentence(rng, before)} {' '.join(words)} {sentence(rng, 50)}"))
        expected[len(rows)] = None
        rows.append((len(rows), " ".join(text.split()[:len(text.split()) // 3][10:])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()} == expected
    phrase = " ".join(f"w{i}" for i in range(40))
    long = spark.createDataFrame([(1, f"{sentence(rng, 35)} {phrase} {sentence(rng, 9)} {phrase}")], "doc_id long, text string")
    found = licenses.scan_licenses(long, {"long": phrase}, []).first()
    assert sorted(p["start"] for p in found["places"]) == [35, 84]


def test_nearest_matches_all_products(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-300, 300, (200, 40))
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (None, [1] * 40), (901, [5])]
    table = spark.createDataFrame(rows, "vec_id long, cells array<long>")
    found = nearest.nearest(table, F.col("vec_id") % 10 == 0).collect()
    x = np.vstack([x, [5] + [0] * 39])
    ids = np.array([*range(200), 901])
    for q in range(0, 200, 10):
        scores = x @ x[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q) == [
            (n + 1, ids[i], scores[i]) for n, i in enumerate(best)]
    assert nearest.nearest(table.limit(0), F.lit(True)).count() == 0
    assert nearest.nearest(table.filter("vec_id = 3"), F.lit(True)).count() == 0


def test_language_model_counts_and_scores(odd, empty):
    learn = F.col("doc_id") % 4 != 1
    found = language_model.score_texts(odd.withColumn("learn", learn)).collect()
    counts = Counter(w for i, t in texts() if i is not None and i % 4 != 1 for w in [*as_words(t), None])
    n, v = sum(counts.values()), len(counts)
    expected = sorted((i or -1, len(w), sum(counts[x] > 0 for x in w),
                       round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), 4))
                      for i, t in texts() for w in [[*as_words(t), None]])
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in found) == expected
    assert all(r["train_tokens"] == n and r["score"] < 0 for r in found)
    copies = [r for r in found if r["doc_id"] in (1, 5)]     # left out of the counts, but repeated elsewhere
    assert all(r["score"] > r["base_score"] for r in copies)
    assert language_model.score_texts(empty.withColumn("learn", F.lit(True))).count() == 0
    nothing = language_model.score_texts(odd.withColumn("learn", F.lit(False))).collect()
    assert all(r["n_known"] == 0 and r["train_tokens"] == 0 and math.isfinite(r["score"]) for r in nothing)


def test_weights_follow_the_better_estimate():
    cells = np.array([[3, 100.0, 1.0, 500], [5, 0.0, 50.0, 500]])
    weights = language_model.learn_weights(cells)
    assert weights[3].argmax() == 0 and weights[5].argmax() == 1
    assert weights.sum(axis=1) == pytest.approx(np.ones(len(weights)))


def test_languages_are_told_apart(spark, odd, empty):
    rng = random.Random(6)
    alphabets = {"aa": "abcde", "bb": "bcdfg", "cc": "éèàbc", "dd": "xyzab", "ee": "klmno", "ff": "opqrs"}
    rows = [(i, sentence(rng, 25, alphabets[lang]), lang) for i in range(360) for lang in [sorted(alphabets)[i % 6]]]
    rows += [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(table.filter("doc_id % 7 != 1"), per_language=50)
    found = {r["doc_id"]: r for r in language.identify_languages(table, model).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows[:360] if i % 7 == 1]) > 0.97
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.identify_languages(odd, language.learn_languages(odd)).count() == len(texts())
    assert {r["lang_pred"] for r in language.identify_languages(odd, language.learn_languages(empty)).collect()} == {"und"}


def test_quality_follows_labels(spark, odd, empty):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 40) if i % 4 else f"{sentence(rng, 1)} " * 30 + "$$$") for i in range(300)] + [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(300).selectExpr("id doc_id", "if(id % 4 = 0, 0, 1) quality")
    model = quality.learn_quality(labels.filter("doc_id % 5 != 0"), table)
    found = {r["doc_id"]: r for r in quality.score_quality(table, model).collect()}
    assert np.mean([found[i]["predicted"] == (i % 4 > 0) for i in range(0, 300, 5)]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found.values()) and len(found) == len(rows)
    unlabelled = quality.learn_quality(labels.limit(0), odd)
    assert quality.score_quality(odd, unlabelled).count() == len(texts())
    assert quality.score_quality(empty, model).count() == 0


def test_quality_threshold_comes_from_all_labelled_documents(spark):
    """As many labelled documents lie below the threshold as are rejected, though few are learned from."""
    rng = random.Random(9)
    texts = [(i, sentence(rng, rng.randrange(1, 40)) + "$" * rng.randrange(8 if i % 5 else 30)) for i in range(500)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.range(500).selectExpr("id doc_id", "if(id % 5 = 0, 0, 1) quality")
    model = quality.learn_quality(labels, table, per_quality=20)
    assert quality.score_quality(table, model).filter("predicted = 0").count() == 100


def test_samples_take_the_smallest_hashes_of_each_label(spark):
    rows = spark.range(20_000).selectExpr("id doc_id", "case when id % 100 > 1 then 'hot' when id % 100 = 1 then 'rare' end label")
    rows = rows.filter("label is not null").unionByName(spark.createDataFrame([(-1, "single")], "doc_id long, label string"))
    found = {(r["label"], r["doc_id"]) for r in per_label(rows, "label", "doc_id", 30).collect()}
    placed = rows.select("label", "doc_id", F.xxhash64(F.lit("sample"), "doc_id").alias("place")).collect()
    want = {(label, r["doc_id"]) for label in ("hot", "rare", "single")
            for r in sorted((r for r in placed if r["label"] == label), key=lambda r: r["place"])[:30]}
    assert found == want and len(want) == 61


@pytest.mark.parametrize("classes", [2, 5, 6, 20, 60])
def test_codewords_lie_apart(classes):
    words = language.codewords(classes)
    apart = [(a != b).sum() for i, a in enumerate(words) for b in words[:i]]
    assert min(apart) >= (1 if classes < 3 else words.shape[1] // 4)


def test_documents_without_language_labels_stay(odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(odd.sparkSession, unlabelled, "").select("doc_id", "text").collect()
    assert Counter(map(tuple, kept)) == Counter((i, t) for i, t in texts() if re.search("[^\\W\\d_]", t or ""))


def test_pipeline_stages(spark, odd, empty, tmp_path):
    bench = texts()[20][1]
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = odd, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == odd.columns + ["shard"] * (name == "sharding")
        kept[name] = Counter(r["doc_id"] for r in docs.select("doc_id").collect())
    assert not {50, 51, 52, 58} & set(kept["language"]) and {53, 54, 57} <= set(kept["language"])
    assert not set(range(6, 12)) & set(kept["near_duplicates"]) and {0, 1, 2, 3} <= set(kept["near_duplicates"])
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {20}
    assert max(n for i, n in kept["mixing"].items() if i is not None) <= 2
    assert kept["sharding"] == kept["mixing"]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


@pytest.mark.parametrize("seen", [[], [(0, 0, 0.5, 40), (3, 5, 1, 70), (3, 0, 2, 9)]])
def test_word_probabilities_sum_to_one(seen):
    """Over all known words and one unknown one, after contexts counted never, once and often."""
    weights = language_model.learn_weights(np.array(seen, float).reshape(-1, 4))
    words = np.array([6, 3, 1, 0])
    for context, pairs in ((0, [0, 0, 0, 0]), (1, [1, 0, 0, 0]), (6, [2, 3, 1, 0])):
        model = language_model.Model(10, 3, weights)
        counts = language_model.Counts(None, None, np.full(4, context), words, np.array(pairs))
        assert (10 ** model.log_probability(counts)).sum() == pytest.approx(1)
