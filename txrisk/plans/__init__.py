"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that write or stream use a scratch directory and return their output, so the dataset is never modified.
The commands in :mod:`txrisk.cli` run the same jobs on user-specified tables.
Each module has a matching ``*_sql`` module with the DuckDB reference queries used by the tests.
"""
