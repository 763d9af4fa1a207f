"""Inputs and outputs: datasets, message feeds and partitioned Parquet tables."""
