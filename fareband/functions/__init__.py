"""Column expressions. None triggers a Spark job, and all work on both batch and streaming DataFrames."""
