"""Predefined queries and job runs over a directory of input tables.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Those that write data
use a new lake in the shared directory and never modify ``data_dir``.

Each module has a companion ``*_sql.py`` with equivalent reference SQL in the DuckDB dialect. The
tests compare the results of the two implementations.
"""
