"""Structured Streaming forms of the jobs.

Sources are folders of Parquet files read as file streams; progress lives in
a checkpoint folder so a stopped query resumes where it left off. Stateless
jobs write to the Parquet file sink, whose commit log makes output
exactly-once. Jobs that upsert run in ``foreachBatch`` and are idempotent, so
a batch replayed after a crash leaves the same result.
"""
