"""Keyed event-time timers on streams.

Event times arrive as epoch microseconds (``event_us``) and output times
leave as ``<name>__us`` columns, so no step depends on the session time zone.

:class:`TokenTimers` keeps the timer of every token in its key's state and arms one
Spark timer at the earliest deadline. When it fires, every token whose deadline the
watermark has reached gets its marker, and the timer is armed again for the rest.
Deadlines that coincide are kept apart, so each token gets its own marker even though
Spark keeps one timer per key and time.

Spark hands rows and state to Python one by one, so a row holds a line's tokens and an
element of the state the timers of many lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

MS = 1_000
US = 1_000_000

TOKEN_TIMER_OUT = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("count", T.IntegerType()),
])


TIMERS = np.dtype([("deadline_us", np.int64), ("line_id", np.int64), ("position", np.int32)])


class TokenTimers(StatefulProcessor):
    """Passes the ``words`` of lines on one by one, each with a marker ``delay_s`` after its arrival.

    The key may be any hash bucket of the lines.
    """

    def __init__(self, delay_s: int = 5, label: str = "timer fired"):
        self.delay, self.label = delay_s * US, label

    def init(self, handle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", T.StructType([T.StructField("timers", T.BinaryType())]))

    def _arm(self, timers: np.ndarray) -> None:
        self.handle.registerTimer(-(-int(timers["deadline_us"].min()) // MS))

    def _rows(self, timers: np.ndarray, kind: str, words, at: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"line_id": timers["line_id"], "position": timers["position"], "kind": kind, "word": words,
                             "at__us": at, "count": np.int32(1)})

    def handleInputRows(self, key, rows, timerValues):
        for lines in rows:
            sizes = lines["words"].map(len).to_numpy()
            timers = np.empty(sizes.sum(), TIMERS)
            if not len(timers):
                continue
            timers["deadline_us"] = np.repeat(lines["event_us"].to_numpy(np.int64) + self.delay, sizes)
            timers["line_id"] = np.repeat(lines["line_id"].to_numpy(np.int64), sizes)
            timers["position"] = np.arange(1, len(timers) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            self.pending.appendValue((timers.tobytes(),))
            self._arm(timers)
            yield self._rows(timers, "token", np.concatenate(lines["words"].to_list()), timers["deadline_us"] - self.delay)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        now = timerValues.getCurrentWatermarkInMs() * MS
        pending = [np.frombuffer(timers, TIMERS) for timers, in self.pending.get()]
        waiting = [rest for timers in pending if len(rest := timers[timers["deadline_us"] > now])]
        self.pending.clear()
        if waiting:
            self.pending.put([(timers.tobytes(),) for timers in waiting])
            self._arm(np.concatenate(waiting))
        for timers in pending:
            due = timers[timers["deadline_us"] <= now]
            if len(due):
                yield self._rows(due, "timer", self.label, due["deadline_us"])

    def close(self) -> None:
        pass
