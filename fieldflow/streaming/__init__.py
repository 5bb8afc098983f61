"""Structured Streaming forms of the ingest, keyed-upsert and rollup jobs.

Each stream uses ``foreachBatch`` and writes every micro-batch into
folders named by its batch id (or partitions it overwrites), so a batch
replayed after a failure rewrites the same output instead of adding to it.
Progress lives in the checkpoint folder, so a stopped job resumes where it
left off.
"""
