"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write
data also take an output directory. Job modules have companion ``*_sql`` modules with equivalent
DuckDB queries, which the tests use as reference implementations.
"""
