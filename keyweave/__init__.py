"""keyweave: keyed stream analytics on Spark.

Composable DataFrame functions for ingesting camera frames, sensor readings and
free text, and for the keyed computations built on them: window aggregates,
running totals, per-key state and timers, and detectors for overheating streaks,
ride departures and peak/valley ride cycles. Every operator works on batch
DataFrames; the jobs in :mod:`keyweave.streaming` run the same logic on
Structured Streaming with checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
