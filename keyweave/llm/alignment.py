"""Align the tokens of two tokenizers over the same texts.

Each tokenizer gives a 0/1 matrix of tokens by bytes. The product of one with the other
transposed links the tokens that overlap, and its values say in how many bytes. Where
tokens of both end at the same byte, the text is cut into groups; matrices of tokens by
groups tell which tokens share one.

How often a pair of ids is linked in the whole corpus says how good a match it is. Texts
are worked on in blocks. A block counts its distinct pairs once, and gets back the total
of each, so that frequent pairs cost a block one row and no task holds all pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.csr import Rows, product, product_sizes
from keyweave.llm.hashing import text_groups
from keyweave.llm.text import read
from keyweave.session import ship_package, stage

STEP_BYTES = 1 << 19      # of text, tokenized and aligned at a time
BLOCK_LINKS = 3_000_000   # whose distinct pairs are counted together
# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer(NamedTuple):
    """``encode`` takes texts without the space before them; ``pieces`` has the bytes of each id."""
    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]
    sizes: np.ndarray      # their lengths

    def side(self, tokens: list[list[int]]) -> Side:
        ids = np.concatenate([np.zeros(0, np.int64), *[np.array(t, np.int64) for t in tokens]])
        return Side(ids, np.array([len(t) for t in tokens], np.int64), Rows.of_runs(self.sizes[ids]))


def _lengths(pieces: list[bytes]) -> np.ndarray:
    return np.array([len(p) for p in pieces])


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte: the byte's own
    if it is printable and no space, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level(path: str) -> Tokenizer:
    """A byte-level BPE tokenizer from its JSON file, whose ids rise in the order of merges."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    byte_of = byte_characters()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return Tokenizer(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], pieces, _lengths(pieces))


@lru_cache(maxsize=2)
def sentence_pieces(path: str) -> Tokenizer:
    """A SentencePiece model, which puts a space before each text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), pieces, _lengths(pieces))


class Side(NamedTuple):
    """The tokens of many texts one after the other, by one tokenizer."""
    ids: np.ndarray
    per_text: np.ndarray     # tokens of each text
    over_bytes: Rows


def encode_both(texts: list[bytes], first: Tokenizer, second: Tokenizer) -> tuple[Side, Side]:
    """Tokens of both tokenizers. A text that is empty, or that one of them doesn't give back
    byte for byte, has none."""
    known = [i for i, text in enumerate(texts) if text]
    strings = [texts[i].decode() for i in known]
    found: tuple[list, list] = ([[]] * len(texts), [[]] * len(texts))
    for i, a, b in zip(known, first.encode(strings), second.encode(strings)):
        whole = b" " + texts[i]
        if (b"".join(map(first.pieces.__getitem__, a)) == whole
                and b"".join(map(second.pieces.__getitem__, b)) == whole):
            found[0][i], found[1][i] = a, b
    return first.side(found[0]), second.side(found[1])


def groups_of(a: Side, b: Side) -> tuple[Rows, Rows]:
    """For both sides, the tokens of each group. Groups end where tokens of both end."""
    ends_a, ends_b = a.over_bytes.starts[1:], b.over_bytes.starts[1:]
    ends = np.zeros(a.over_bytes.width + 1, bool)
    ends[ends_a] = True
    shared = ends_b[ends[ends_b]]
    return tuple(Rows.of_runs(np.diff(np.searchsorted(e, shared, side="right"), prepend=0)) for e in (ends_a, ends_b))


def overlaps(a: Side, b: Side) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links between the tokens that overlap, with the number of shared bytes, block by block."""
    return product(a.over_bytes, b.over_bytes.transposed())


def shared_groups(a: Rows, b: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links between all tokens of ``a`` and ``b`` that share a group, block by block."""
    return product(a.transposed(), b)


def _written(a: Side, b: Side, in_a: Rows, in_b: Rows, bounds: np.ndarray) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``. ``bounds`` tells where its groups begin."""
    sizes_a, sizes_b = in_a.sizes(), in_b.sizes()
    group_a, group_b = (np.repeat(np.arange(len(s)), s) for s in (sizes_a, sizes_b))
    width = int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    last_a, last_b = in_a.starts[1:] - 1, in_b.starts[1:] - 1
    ending_a, ending_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    ending_a[last_a], ending_b[last_b] = width, 2 * width
    codes[np.arange(len(a.ids)) + in_b.starts[:-1][group_a]] = a.ids + ending_a
    codes[np.arange(len(b.ids)) + in_a.starts[1:][group_b]] = b.ids + ending_b
    words = _numbers(width)
    cuts = (in_a.starts + in_b.starts)[bounds].tolist()
    return ["".join(map(words.__getitem__, codes[i:j].tolist()))[:-1] for i, j in zip(cuts, cuts[1:])]


@lru_cache(maxsize=4)
def _numbers(width: int) -> list[str]:
    """Decimal numbers below ``width`` followed by a comma, then by a bar, then by a semicolon."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(width)]


BLOCK = ("block string, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
         "n_shared array<long>, groups_sha256 array<string>, n_pairs array<int>, pair array<int>, held array<int>, "
         "ids array<struct<a: int, b: int, links: long>>")


class Aligned(NamedTuple):
    """Some aligned texts: a row of figures for each, and the id pairs that are linked in them."""
    figures: pa.Table
    text: np.ndarray      # of each link
    pair: np.ndarray      # both ids of each link in one number


def align_block(doc_ids: pa.Array, texts: list[bytes], first: Tokenizer, second: Tokenizer) -> Aligned:
    a, b = encode_both(texts, first, second)
    in_a, in_b = groups_of(a, b)
    ends = np.concatenate(([0], np.cumsum(a.per_text)))
    bounds = np.searchsorted(in_a.starts, ends)
    text_of = np.repeat(np.arange(len(texts)), a.per_text)
    links = [(text_of[i], a.ids[i] << 32 | b.ids[j]) for i, j, _ in overlaps(a, b)]
    text, pair = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*links) if links else ((), ())))
    shared = np.concatenate(([0], np.cumsum(product_sizes(in_a.transposed(), in_b))))[ends]
    written = _written(a, b, in_a, in_b, bounds)
    return Aligned(pa.table({
        "doc_id": doc_ids, "n_a": a.per_text, "n_b": b.per_text, "n_groups": np.diff(bounds),
        "n_links": np.bincount(text, minlength=len(texts)), "n_shared": np.diff(shared),
        "groups_sha256": pa.array([w and hashlib.sha256(w.encode()).hexdigest() for w in written], pa.string())}), text, pair)


def _packed(parts: list[Aligned], name: str) -> pa.RecordBatch:
    """One row for a block: its figures, its distinct pairs of linked ids (``ids``), and which of
    them each text has (``n_pairs`` places in ``ids``, each ``held`` times)."""
    figures = pa.concat_tables([p.figures for p in parts])
    firsts = np.cumsum([0] + [p.figures.num_rows for p in parts])
    distinct = pa.array(np.concatenate([p.pair for p in parts])).dictionary_encode()
    places, ids = distinct.indices.to_numpy(), distinct.dictionary.to_numpy()
    size = max(len(ids), 1)
    held = np.concatenate([p.text + first for p, first in zip(parts, firsts)]) * size + places
    held.sort()
    new = np.flatnonzero(np.diff(held, prepend=-1))
    columns = {name: figures[name].combine_chunks() for name in FIGURES} | {
        "n_pairs": pa.array(np.bincount(held[new] // size, minlength=figures.num_rows), pa.int32()),
        "pair": pa.array(held[new] % size, pa.int32()), "held": pa.array(np.diff(new, append=len(held)), pa.int32()),
        "ids": pa.StructArray.from_arrays([pa.array(ids >> 32, pa.int32()), pa.array(ids & 0xFFFFFFFF, pa.int32()),
                                           pa.array(np.bincount(places, minlength=len(ids)), pa.int64())], ["a", "b", "links"])}
    row = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_pydict({"block": pa.array([name])} | {k: row(v) for k, v in columns.items()})


def _align(load: Callable[[], tuple[Tokenizer, Tokenizer]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = load()
        parts: list[Aligned] = []
        made = links = 0
        for batch in batches:
            for part, texts in text_groups(batch, STEP_BYTES):
                parts.append(align_block(part.column("doc_id"), texts, first, second))
                links += len(parts[-1].pair)
                if links >= BLOCK_LINKS:
                    yield _packed(parts, f"{TaskContext.get().partitionId()}-{made}")
                    parts, links, made = [], 0, made + 1
        if parts:
            yield _packed(parts, f"{TaskContext.get().partitionId()}-{made}")
    return run


FIGURES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_shared", "groups_sha256"]


def _rate(blocks: pa.Table, totals: pa.Table) -> pa.Table:
    """Add to each text of a block how common its links are. ``totals`` has the block's pairs."""
    flat = lambda name: pc.list_flatten(blocks[name])
    place = totals["place"].to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = totals["total"].to_numpy(), totals["best"].to_numpy()
    pair, held = flat("pair").to_numpy(), flat("held").to_numpy()
    ends = np.cumsum(flat("n_pairs").to_numpy(), dtype=np.int64)
    per_text = lambda value: np.diff(np.concatenate(([0], np.cumsum(held * value[pair])))[ends], prepend=0)
    return pa.table({name: flat(name) for name in FIGURES} | {"n_best": per_text(best), "count_sum": per_text(count)})


def align_texts(documents: DataFrame, load: Callable[[], tuple[Tokenizer, Tokenizer]]) -> DataFrame:
    """Align the tokens of two tokenizers over all texts of ``documents`` (``doc_id``, ``text``).

    ``load`` gives both tokenizers and is called in the tasks. One row per input row:
    ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links`` between tokens that overlap;
    ``n_shared``, pairs of tokens in a common group; ``groups_sha256``, the digest of the groups'
    ids; ``n_best``, links whose pair of ids is the most common one for the id of the second
    tokenizer; ``count_sum``, over all links, how often their pair of ids is linked in the corpus.
    Null and empty texts, and those that a tokenizer changes, have zeros and an empty digest.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    blocks = stage(texts.mapInArrow(_align(load), BLOCK), "aligned_texts", large_rows=True)
    pairs = blocks.select(F.col("block").alias("asking"), F.posexplode("ids").alias("place", "_id")).select("asking", "place", "_id.*")
    totals = stage(pairs.groupBy("a", "b").agg(F.sum("links").alias("total")), "linked_ids")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    rated = totals.join(most, "b").select("a", "b", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    answers = pairs.drop("links").join(rated, ["a", "b"]).select("asking", "place", "total", "best")
    schema = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'long'}" for name in [*FIGURES, "n_best", "count_sum"])
    return blocks.drop("ids").groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(_rate, schema)


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token alignment of all documents between a byte-level and a SentencePiece vocabulary.

    ``tokenizers`` is the folder of both files, found at the same path on every executor;
    by default that of the environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_texts(read(spark, data_dir, "documents"),
                       lambda: (byte_level(f"{folder}/byte_bpe_50k.json"), sentence_pieces(f"{folder}/piece_bpe_32k.model")))
