"""fieldflow: farm-sensor and weather data processing on Spark.

The package turns raw sensor readings, API posts, device sync batches,
weather-service bundles, packed forecasts, farmer records, a keyed change
feed and a property graph into validated tables, nested documents,
rollups and serving snapshots. Every job is a lazy DataFrame plan; the
only driver-side work is planning and the occasional scalar (a row count
or a maximum date).

Layout:
    sources    reading tables and JSON documents, writing tables and shards
    functions  column-expression helpers (time parsing, canonical JSON, hashing)
    operators  reusable DataFrame -> DataFrame building blocks
    plans      the table-level jobs over the project's own tables
    streaming  Structured Streaming forms of ingest, upsert and rollup jobs
"""

__all__ = ["session"]
