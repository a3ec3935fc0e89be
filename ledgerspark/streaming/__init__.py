"""Structured Streaming forms of the ledger jobs.

Journal lines arrive as Parquet files in a folder. Every job keeps its
progress in a checkpoint folder and writes each micro-batch idempotently,
keyed by batch id, so a restart neither loses nor repeats output.
"""
