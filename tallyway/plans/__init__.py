"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns its main result as a DataFrame.

Jobs that persist tables also take ``out_dir`` and resume when rerun with the same directory. If it is omitted,
they use a new scratch directory. Keyword-only parameters are also exposed as command-line options.
Each ``*_sql`` module provides equivalent DuckDB SQL queries for the corresponding job module.
"""
