"""Structured Streaming versions of the ingestion steps.

Both jobs read Parquet files as they land in a folder, keep their progress in a
checkpoint folder and append to a Parquet file sink, whose commit log makes
every micro-batch land exactly once. Restarting a job with the same checkpoint
continues where it stopped.
"""
