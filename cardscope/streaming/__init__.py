"""Structured Streaming jobs that keep rollups current as rows arrive.

Each job reads a landing folder of Parquet files as a stream (files are
taken in arrival order), turns every micro-batch into partial aggregates
and merges them into a stored table with ``foreachBatch``. Every stored
version records the micro-batch that produced it, so a batch replayed after
a restart is recognised and skipped: no row is lost or counted twice.
"""
