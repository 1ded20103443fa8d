"""Token alignment against plain Python and the tokenizers' own offsets."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from compare import row_groups

from keyweave.llm import alignment, csr


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_products_match_dense_matrices(monkeypatch):
    monkeypatch.setattr(csr, "WORK", 7)
    rng = np.random.default_rng(1)
    for shape in [(6, 5, 7), (1, 1, 1), (9, 3, 4), (4, 0, 3), (0, 4, 2)]:
        dense = [rng.random(s) < 0.4 for s in (shape[:2], shape[1:])]
        left, right = (csr.Rows(np.concatenate(([0], np.cumsum(m.sum(axis=1)))).astype(int), np.nonzero(m)[1], m.shape[1])
                       for m in dense)
        found = np.zeros((shape[0], shape[2]), int)
        for rows, columns, values in csr.product(left, right):
            assert not found[rows, columns].any()
            found[rows, columns] = values
        want = dense[0].astype(int) @ dense[1].astype(int)
        assert (found == want).all()
        assert (csr.product_sizes(left, right) == want.sum(axis=1)).all()
        back = left.transposed().transposed()
        assert (back.starts == left.starts).all() and (back.columns == left.columns).all()


def texts() -> list[str | None]:
    """Made-up texts: words of several scripts, odd spaces, control strings, and texts that a
    tokenizer doesn't give back."""
    rng = random.Random(2)
    words = ["the", "tokenization", "Éclair", "naïve", "東京", "😀", "  ", "\n", "\t", "don't", "12345", "<|endoftext|>", "</s>", "ß"]
    made = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(60)]
    return [*made, None, "", " ", "▁", "a", "a", "a\x00b", "x" * 5000, " ".join(rng.choices(words, k=20_000))]


def brute_force(a: list[int], b: list[int], pieces_a: list[bytes], pieces_b: list[bytes]):
    """Groups as text and all overlapping id pairs, token by token."""
    spans, at = [], 0
    for ids, pieces in ((a, pieces_a), (b, pieces_b)):
        at, found = 0, []
        for i in ids:
            found.append((at, at + len(pieces[i]), i))
            at += len(pieces[i])
        spans.append(found)
    shared = {e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}
    groups, start, i, j, links = [], 0, 0, 0, []
    for end in sorted(shared):
        i2, j2 = (next(k for k, s in enumerate(side[at:], at) if s[1] == end) + 1 for side, at in ((spans[0], i), (spans[1], j)))
        ga, gb = spans[0][i:i2], spans[1][j:j2]
        groups.append((ga, gb))
        links += [(x[2], y[2]) for x in ga for y in gb if max(x[0], y[0]) < min(x[1], y[1])]
        i, j = i2, j2
    written = ";".join("|".join(",".join(str(s[2]) for s in side) for side in g) for g in groups)
    return written, links, sum(len(x) * len(y) for x, y in groups), len(groups)


def test_alignment_matches_brute_force(spark, folder, monkeypatch):
    from tokenizers import Tokenizer

    pieces = [alignment.byte_level(f"{folder}/byte_bpe_50k.json").pieces,
              alignment.sentence_pieces(f"{folder}/piece_bpe_32k.model").pieces]
    given = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    given.encode_special_tokens = True
    second = alignment.sentence_pieces(f"{folder}/piece_bpe_32k.model")
    rows = list(enumerate(texts())) + [(None, "no id"), (3, "again")]
    want, pairs = [], Counter()
    for doc_id, text in rows:
        a = given.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode([text])[0] if text else []
        if any(b"".join(p[i] for i in ids) != (" " + (text or "")).encode() for ids, p in zip((a, b), pieces)):
            a, b = [], []
        written, links, shared, groups = brute_force(a, b, *pieces)
        pairs.update(links)
        want.append((doc_id, len(a), len(b), groups, len(links), shared, written and hashlib.sha256(written.encode()).hexdigest(), links))
    most = Counter()
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    want = [(*w[:-1], sum(pairs[p] == most[p[1]] for p in w[-1]), sum(pairs[p] for p in w[-1])) for w in want]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, pair string").repartition(3)
    found = alignment.align_texts(documents, lambda: (alignment.byte_level(f"{folder}/byte_bpe_50k.json"),
                                                      alignment.sentence_pieces(f"{folder}/piece_bpe_32k.model")))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert sum(w[1] == 0 for w in want) >= 3
    assert alignment.align_texts(documents.limit(0), lambda: None).count() == 0


def test_shared_groups(folder):
    first, second = alignment.byte_level(f"{folder}/byte_bpe_50k.json"), alignment.sentence_pieces(f"{folder}/piece_bpe_32k.model")
    a, b = alignment.encode_both(["unbelievable tokenizations".encode()], first, second)
    in_a, in_b = alignment.groups_of(a, b)
    links = {(i, j) for rows, columns, _ in alignment.shared_groups(in_a, in_b) for i, j in zip(rows.tolist(), columns.tolist())}
    overlapping = {(i, j) for rows, columns, _ in alignment.overlaps(a, b) for i, j in zip(rows.tolist(), columns.tolist())}
    assert overlapping <= links and len(links) == (in_a.sizes() * in_b.sizes()).sum()


def test_tasks_hold_one_block_at_a_time(spark, monkeypatch):
    """Parquet keeps a row group in memory, so the blocks of a task must not share one."""
    monkeypatch.setattr(alignment, "STEP_BYTES", 10)
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 10)
    pieces = [bytes([i]) for i in range(256)]
    single_bytes = alignment.Tokenizer(lambda texts: [list(f" {t}".encode()) for t in texts], pieces, np.ones(256, np.int64))
    documents = spark.createDataFrame([(i, "a text of some length") for i in range(20)], "doc_id long, text string").coalesce(1)
    found = alignment.align_texts(documents, lambda: (single_bytes, single_bytes)).collect()
    assert {(r["n_a"], r["n_links"], r["n_best"]) for r in found} == {(22, 22, 22)}
    written = row_groups(spark, "aligned_texts")
    assert max(rows for rows, _ in written) > 1
    assert all(rows == groups for rows, groups in written if rows)
