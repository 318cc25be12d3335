"""Structured Streaming versions of the ingest jobs.

Each stream keeps its progress in a checkpoint folder next to its output, so
stopping and restarting continues where it left off without losing or
repeating input. Inputs are file streams of Parquet tables; a production
deployment may point the same transformations at another streaming source.
"""
