"""Predefined queries: functions of ``(spark, data_dir)`` over the tables in one data directory.

Each query reads its tables and passes them to an operator, job or model with default settings.
Queries that write use scratch storage. The accompanying ``.sql`` files are DuckDB reference
implementations, written for clarity rather than scale; the tests compare the two results.
"""
