"""Batch jobs. Each takes a SparkSession and the source data directory, and returns its main result.

Each module lists its jobs in ``__all__``. Jobs that write tables or models also take ``out_dir``. Where possible,
a companion ``*_sql`` module provides equivalent DuckDB reference queries; the tests compare the two.
"""
