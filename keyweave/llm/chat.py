"""Chat transcripts as training text.

A message is a list of typed parts: text, or an image, sound or document that is
attached. A visitor turns the parts into one string, in their order. Each attachment
leaves a placeholder there and is recorded with its reference and with the number of
tokens that the placeholder stands for. The template marks where each turn begins and
ends. Control strings of the template that occur inside texts are escaped, and come
back unchanged when the output is read.

Messages are formatted one by one. Whole conversations are then read in order as
streams, so a conversation of any length needs no more memory than a batch of rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.session import ship_package

PARTS = "array<struct<kind: string, text: string, ref: string, size: bigint>>"


@dataclass(frozen=True)
class Template:
    """The control strings of a chat format. Each has at least two characters.

    ``roles`` open a turn; any other role stands between the two ``other_role`` strings.
    ``end`` closes a turn. ``placeholders`` has a string for each kind of attachment and
    the tokens that one unit of its size takes; other kinds use that of "document".
    """
    roles: dict[str, str] = field(default_factory=lambda: {
        "system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"})
    other_role: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    end: str = "</s>"
    placeholders: dict[str, tuple[str, int]] = field(default_factory=lambda: {
        "image": ("<image>", 1), "audio": ("<audio>", 25), "document": ("<document>", 1)})
    learned_role: str = "assistant"

    def _strings(self) -> set[str]:
        return {*self.roles.values(), *self.other_role, self.end, *(p for p, _ in self.placeholders.values())}

    @cached_property
    def controls(self) -> re.Pattern:
        """Any control string; the longest one where several begin."""
        return re.compile("|".join(map(re.escape, sorted(self._strings(), key=len, reverse=True))))

    @cached_property
    def _split_controls(self) -> re.Pattern:
        """A control string with any number of backslashes after its first character."""
        return re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in sorted(self._strings())))

    def escape(self, text: str) -> str:
        """Break up control strings by a backslash; those broken already get one more."""
        return self._split_controls.sub(lambda slashes: slashes[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._split_controls.sub(lambda slashes: slashes[0][1:], text)

    def opening(self, role: str) -> str:
        return self.roles.get(role) or self.escape(role).join(self.other_role)


class PartVisitor:
    """Writes the parts of one turn. ``spans`` tells where its texts lie in what is written,
    ``attachments`` what its placeholders stand for."""

    def __init__(self, template: Template, role: str | None):
        self.template = template
        self.written = template.opening(role or "")
        self.spans: list[dict] = []
        self.attachments: list[dict] = []
        self._texts: list[str] = []

    def visit(self, part: dict | None) -> None:
        if part is None:
            return
        if part["kind"] in (None, "text"):
            self._texts.append(part["text"] or "")
        else:
            self.attachment(part)

    def attachment(self, part: dict) -> None:
        known = self.template.placeholders
        placeholder, tokens = known.get(part["kind"], known["document"])
        self._write_texts()
        self.written += placeholder
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "tokens": tokens * max(part["size"] or 0, 0)})

    def _write_texts(self) -> None:
        """Escape neighbouring texts as one: a control string may span them."""
        text = self.template.escape("".join(self._texts))
        if text:
            self.spans.append({"start": len(self.written), "end": len(self.written) + len(text)})
        self.written += text
        self._texts = []

    def close(self) -> str:
        self._write_texts()
        return self.written + self.template.end


def read_turn(written: str, template: Template) -> tuple[str, str]:
    """Role and text of a formatted turn; attachments remain as placeholders."""
    opening = template.controls.match(written)
    roles = {mark: role for role, mark in template.roles.items()}
    role, start = roles.get(opening[0]), opening.end()
    if role is None:
        closing = template.controls.search(written, start)
        role, start = template.unescape(written[start:closing.start()]), closing.end()
    text, at = [], start
    for mark in template.controls.finditer(written, start):
        text.append(template.unescape(written[at:mark.start()]))
        if mark[0] == template.end:
            return role, "".join(text)
        text.append(mark[0])
        at = mark.end()
    raise ValueError("a turn has no end")


FORMATTED = ("conv_id long, turn long, formatted string, loss array<struct<start: int, end: int>>, "
             "attachments array<struct<kind: string, ref: string, tokens: bigint>>")


def format_messages(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """Messages (``conv_id``, ``turn``, ``role``, ``parts`` as :data:`PARTS`) as formatted turns.

    One row per message: ``conv_id``, ``turn``, ``formatted``; ``loss``, the spans of
    ``formatted`` that a model learns to write, which are the texts of the template's learned
    role; and ``attachments``, in the order of their placeholders. Null parts and texts count
    as empty, a null role as an empty one.
    """
    ship_package(messages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for message in batch.to_pylist():
                visitor = PartVisitor(template, message["role"])
                for part in message["parts"] or []:
                    visitor.visit(part)
                rows.append({"conv_id": message["conv_id"], "turn": message["turn"], "formatted": visitor.close(),
                             "loss": visitor.spans if message["role"] == template.learned_role else [],
                             "attachments": visitor.attachments})
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role",
                           F.col("parts").cast(PARTS).alias("parts")).mapInArrow(write, FORMATTED)


SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])))])


class _Digest:
    """What is read back of one conversation."""

    def __init__(self, template: Template):
        self.template = template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = self.n_attachments = self.attachment_tokens = 0

    def add(self, formatted: str, loss: list[dict], attachments: list[dict]) -> None:
        role, text = read_turn(formatted, self.template)
        self.turns.update(f"{role}\n{text}\n".encode())
        for span in loss:
            learned = self.template.unescape(formatted[span["start"]:span["end"]])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.n_turns += 1
        self.formatted_chars += len(formatted)
        self.n_attachments += len(attachments)
        self.attachment_tokens += sum(a["tokens"] for a in attachments)

    def row(self, conv_id: int | None) -> dict:
        return {"conv_id": conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(),
                "formatted_chars": self.formatted_chars, "n_attachments": self.n_attachments,
                "attachment_tokens": self.attachment_tokens}


def read_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read the turns of :func:`format_messages` back; one row per conversation.

    ``turns_sha256`` is the digest of each turn's role and text, each followed by a line
    feed; ``loss_chars`` and ``loss_sha256`` are the length and digest of the texts to learn,
    unescaped. A conversation is its turns in order, one after the other. Turns that share
    a number stay apart, ordered by what is written; those without a number come first.
    """
    ship_package(formatted.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in _Digest(template).row(0)])
        current, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if digest is None or row["conv_id"] != current:
                    if digest:
                        done.append(digest.row(current))
                    current, digest = row["conv_id"], _Digest(template)
                digest.add(row["formatted"], row["loss"], row["attachments"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if digest:
            yield pa.RecordBatch.from_pylist([digest.row(current)], schema)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, n_attachments long, attachment_tokens long"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format plain messages (``conv_id``, ``turn``, ``role``, ``text``) and read them back."""
    text = F.struct(F.lit("text").alias("kind"), "text", F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("long").alias("size"))
    return read_conversations(format_messages(messages.withColumn("parts", F.array(text))))
