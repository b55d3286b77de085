"""Continuously updated versions of the complaint and air service jobs.

Sources are any streaming DataFrames with the raw table's schema (for
example a folder of Parquet files read with ``spark.readStream``). State
lives in Structured Streaming's checkpoint; sinks write one folder per
micro-batch id, so a batch replayed after a failure overwrites its own
output instead of adding to it.
"""
