"""Table-level jobs over the project's own tables.

Each public job takes ``(spark, base)`` where ``base`` is the folder that
holds the Parquet tables, and returns a lazy DataFrame. Jobs that must
write (shards, exports, lakes, warehouse tables) write under a fresh
folder inside the session's checkpoint root and return what they read back.
"""
