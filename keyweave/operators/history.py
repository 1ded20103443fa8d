"""What a detector would have found at earlier moments, when some frames had not arrived yet.

Moments are numbered. Every frame has a version for each moment at which it first counts or
changes. The detector looks at a span of frames again only for moments at which a frame of
that span changed, or at which the span started in another state. So the work grows with
late frames and not with the number of moments.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyweave.functions.parse import validate_camera_messages
from keyweave.operators.machines import Frames, Machine
from keyweave.operators.scan import millis_chunk
from keyweave.session import ship_package, stage

SPAN = ["camera_id", "part"]
ALWAYS = 2**63 - 1     # ``until`` of what still holds
ROWS_AT_ONCE = 10_000


def frame_versions(messages: DataFrame, moment_of: Callable[[Column], Column]) -> DataFrame:
    """Frames as they were known: camera_id, ts, pass_count, ``since`` a moment and before ``until``.

    ``moment_of`` gives the first moment at which a message counts, from its received_at. Of the
    messages of a frame that count, the one with the smallest msg_id wins. The last version has
    no ``until``.
    """
    valid = validate_camera_messages(messages.select("msg_id", "received_at", "payload")).where("valid")
    seen = valid.groupBy("camera_id", "ts", moment_of(F.col("received_at")).cast("bigint").alias("since")).agg(
        F.min_by("pass_count", "msg_id").alias("pass_count"), F.min("msg_id").alias("msg_id"))
    in_order = Window.partitionBy("camera_id", "ts").orderBy("since")
    winner = F.min("msg_id").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (seen.withColumn("_winner", winner).where("_winner is null or msg_id < _winner")
            .withColumn("until", F.lead("since").over(in_order)).drop("_winner", "msg_id"))


def _at(frames: Frames, moment: int) -> Frames:
    known = (frames["since"] <= moment) & (frames["until"] > moment)
    return {c: values[known] for c, values in frames.items()}


def _pieces(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[tuple[str, int], Frames]]:
    """Cut sorted batches where a new span begins."""
    for batch in batches:
        columns = {c: batch[c].to_numpy() for c in batch}
        camera, part = (columns[c] for c in SPAN)
        begins = np.flatnonzero((camera[1:] != camera[:-1]) | (part[1:] != part[:-1])) + 1
        for first, end in pairwise([0, *begins.tolist(), len(batch)]):
            if first < end:
                yield (camera[first], int(part[first])), {c: values[first:end] for c, values in columns.items()}


def _for_each_span(rows: DataFrame, find: Callable[[tuple[str, int], Frames], Iterable[tuple]], schema: str) -> DataFrame:
    """The rows that ``find`` gives for the key and the columns of each span.

    Spans are many and small, so tasks read them one after another from large batches. A task
    holds one span and one batch at a time.
    """
    names = [column.split()[0] for column in schema.split(", ")]

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for key, pieces in groupby(_pieces(batches), lambda piece: piece[0]):
            pieces = [columns for _, columns in pieces]
            yield from find(key, {c: np.concatenate([p[c] for p in pieces]) for c in pieces[0]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = found(batches)
        while some := list(islice(rows, ROWS_AT_ONCE)):
            yield pd.DataFrame(some, columns=names)

    return rows.repartition(*SPAN).sortWithinPartitions(*SPAN).mapInPandas(run, schema)


def _states(machine: Machine):
    """Go through the moments of one camera. At each, follow its state from the first changed
    span on, until no changed span is left and the state is as before."""
    def run(key, spans: pd.DataFrame) -> pd.DataFrame:
        parts: list[int] = []
        summaries: dict[int, list[int]] = {}
        states: dict[int, list[int]] = {}
        out = []
        for moment, changed in spans.sort_values("since").groupby("since"):
            changed = {int(r.part): [int(x) for x in r.summary] for r in changed.itertuples(index=False)}
            for part in changed.keys() - summaries.keys():
                insort(parts, part)
            summaries |= changed
            at = bisect_left(parts, min(changed))
            state = machine.after(states[parts[at - 1]], summaries[parts[at - 1]]) if at else machine.start
            for part in parts[at:]:
                if part not in changed and states[part] == state:
                    if part > max(changed):
                        break
                else:
                    states[part] = state
                    out.append((key[0], part, int(moment), state))
                state = machine.after(state, summaries[part])
        return pd.DataFrame(out, columns=["camera_id", "part", "since", "state"])
    return run


def detections_over_time(frames: DataFrame, machine: Machine) -> DataFrame:
    """The rows that ``machine`` finds at every moment: its columns, ``since`` and ``until``.

    ``frames`` are those of :func:`frame_versions` with the machine's columns. A row holds from
    moment ``since`` on and before ``until``; a row that stays the same may come in several pieces.
    """
    ship_package(frames.sparkSession)
    columns = ["ts", *machine.frame_columns, "since", "until"]
    frames = stage(frames.withColumns({"ts": F.unix_micros("ts"), "until": F.coalesce("until", F.lit(ALWAYS)),
                                       "part": millis_chunk(F.col("ts"))}).select(*SPAN, *columns), "frame_versions")

    def summarise(key: tuple[str, int], frames: Frames) -> Iterator[tuple]:
        for moment in np.unique(frames["since"]).tolist():
            yield *key, moment, machine.summary(_at(frames, moment))

    summaries = _for_each_span(frames, summarise, "camera_id string, part bigint, since bigint, summary array<bigint>")
    states = stage(summaries.groupBy("camera_id").applyInPandas(
        _states(machine), "camera_id string, part bigint, since bigint, state array<bigint>"), "states_over_time")

    def find(key: tuple[str, int], rows: Frames) -> Iterator[tuple]:
        is_state = rows["is_state"]
        frames = {c: rows[c][~is_state] for c in columns}
        states = sorted(zip(rows["since"][is_state].tolist(), rows["state"][is_state]), key=lambda state: state[0])
        for (since, state), (until, _) in pairwise([*states, (ALWAYS, None)]):
            for row in machine.rows(_at(frames, since), [int(x) for x in state]):
                yield key[0], *row, since, until

    # The states of a span travel with its frames.
    both = frames.withColumn("is_state", F.lit(False)).unionByName(
        states.withColumns({"is_state": F.lit(True)} | {c: F.lit(0) for c in columns if c != "since"}), allowMissingColumns=True)
    found = _for_each_span(both, find, f"camera_id string, {', '.join(f'{c} bigint' for c in machine.row_columns)}, since bigint, until bigint")
    return found.select("camera_id", *[F.timestamp_micros(c).alias(c.removesuffix("_us")) if c.endswith("_us") else F.col(c)
                                       for c in machine.row_columns], "since", F.nullif("until", F.lit(ALWAYS)).alias("until"))
