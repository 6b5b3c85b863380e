"""Structured Streaming forms of the operators.

Stateless transforms write to a Parquet file sink, whose commit log makes
output exactly-once across restarts.  Jobs that keep a sample or sketch
use ``foreachBatch``: batch ``b`` reads the state saved by the latest
earlier batch and writes its own state and output to folders named by
its batch id, so a replayed batch overwrites what it wrote before and a
restart resumes from the saved state.
"""
