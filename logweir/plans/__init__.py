"""Predefined jobs that run on a directory of Parquet tables.

Each job takes ``(spark, data_dir)``, composes operators with fixed settings and returns a flat
DataFrame. Jobs that write data use their own new directory under ``spark.checkpoint.dir``;
the input tables are never modified. Each module has a companion ``*_sql`` module with equivalent
DuckDB reference queries, which the tests use to verify the jobs' results.
"""
