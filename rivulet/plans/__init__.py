"""Jobs: one function of ``(spark, tables_dir)`` per job, with reference SQL.

``feed`` (samples, ranges, transforms, iteration over the integer feed),
``visitors`` (distinct visitors from log lines), ``keyed`` (SET/GET
commands), ``generated`` (synthetic data and CSV ingest) and ``streams``
(the streaming jobs, run to completion).
"""
