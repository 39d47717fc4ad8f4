"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries that write intermediate data use a new directory under ``spark.checkpoint.dir``. The
``*_sql`` modules provide equivalent DuckDB SQL, which the tests use as a reference.
"""
