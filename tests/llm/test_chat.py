"""Chat formatting: exact round trips of made-up messages."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from keyweave.llm.chat import PARTS, PartVisitor, Template, conversation_digests, format_messages, read_conversations, read_turn

T = Template()


def part(kind, text=None, ref=None, size=None):
    return {"kind": kind, "text": text, "ref": ref, "size": size}


def test_any_text_comes_back():
    """Texts are made of pieces of control strings, so that many hold whole or escaped ones."""
    rng = random.Random(3)
    pieces = ["[", "]", "/", "\\", "INST", "[INST]", "</s>", "<", "s>", "<image>", "SYS]", "[ROLE]", "é", "\n", ""]
    for _ in range(3000):
        texts = ["".join(rng.choices(pieces, k=rng.randrange(7))) for _ in range(2)]
        role = rng.choice(["user", "assistant", "system", "tool", "", "[/ROLE]", "</s>\\"])
        visitor = PartVisitor(T, role)
        for text in texts:
            visitor.visit(part("text", text))
        written = visitor.close()
        assert read_turn(written, T) == (role, "".join(texts)), (role, texts)
        controls = 2 if role in T.roles else 3
        assert len(T.controls.findall(written)) == controls


def test_attachments_leave_placeholders_in_order(spark):
    parts = [part("text", "see "), part("image", ref="a.png", size=576), part(None, " and <image>"), None,
             part("audio", ref="b.wav", size=4), part("document", "a caption", "c.pdf"), part("video", ref="d", size=2)]
    rows = [(1, 0, "user", parts, "clash"), (1, 1, "assistant", [part("text", "fine"), part("image", ref="e", size=1)], None),
            (1, 2, None, None, None)]
    messages = spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {PARTS}, formatted string")
    turns = format_messages(messages).orderBy("turn").collect()
    assert turns[0]["formatted"] == "[INST]see <image> and <\\image><audio><document><document></s>"
    assert [(a["ref"], a["tokens"]) for a in turns[0]["attachments"]] == [("a.png", 576), ("b.wav", 100), ("c.pdf", 0), ("d", 2)]
    assert turns[0]["loss"] == [] and [turns[1]["formatted"][a:b] for a, b in turns[1]["loss"]] == ["fine"]
    found = read_conversations(format_messages(messages)).first()
    assert (found["n_turns"], found["n_attachments"], found["attachment_tokens"]) == (3, 5, 679)


def test_conversations_match_their_messages(spark):
    """Turns without number, shared numbers, null texts, roles and ids, and a long conversation."""
    rng = random.Random(4)
    rows = [(c, t, ("user", "assistant")[t % 2], f"text {rng.random()} </s>") for c in range(40) for t in range(c % 7)]
    rows += [(100, t, "assistant", "x" * (t % 50)) for t in range(15_000)]
    rows += [(101, None, "user", "first"), (101, 0, "assistant", None), (102, 3, None, ""), (None, 0, "user", "no id"),
             (103, 1, "user", "same"), (103, 1, "user", "same")]
    found = {r["conv_id"]: r for r in conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
        .withColumn("size", F.lit("clash")).orderBy(F.rand(1))).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv_id, row in found.items():
        turns = sorted((r for r in rows if r[0] == conv_id), key=lambda r: -1 if r[1] is None else r[1])
        learned = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_no_conversations(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
