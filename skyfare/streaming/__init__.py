"""Structured Streaming versions of the loaders and live reports.

Each stream keeps its progress and state in a checkpoint under the shared
folder, so a restarted query neither skips nor repeats input, and writes
through an exactly-once sink (the Parquet file sink, or ``foreachBatch``
writes keyed so that a replayed batch rewrites the same rows).
"""
