"""Predefined queries: functions that take ``(spark, data_dir)`` and use standard parameter values.

``data_dir`` holds the Parquet tables defined in ``sources.tables``. Queries that run a full job
pass it input files exported from those tables and a scratch output folder.

Queries with an exact result have a matching ``<QUERY>_SQL`` constant: a DuckDB reference
implementation written for clarity rather than scale. The tests compare the two.
"""
