"""Predefined queries over a data directory, each a function taking ``(spark, data_dir)``.

The directory contains ``flights``, ``new_flights``, ``planes``, ``airports`` and ``carriers`` as
``<name>.parquet``, and raw CSV files as tables of lines. Each ``*_sql`` module reimplements the queries
of its companion module in DuckDB SQL, so that results can be cross-checked on an independent engine.
"""
