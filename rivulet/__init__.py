"""rivulet: summaries of large tables and streams, written as Spark jobs.

The library samples a feed reproducibly, classifies values into ranges
learned from a running sample, counts distinct visitors with mergeable
sketches, runs bounded batch and feedback iterations, keeps a keyed table
of last writes, and generates deterministic synthetic data.  Every
operator takes and returns DataFrames; streams use Structured Streaming.
"""

__version__ = "0.1.0"
