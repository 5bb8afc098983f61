"""The tagged lake: documents from several sources in one envelope
(``sourceDB``, ``_id``, ``ingestedAt``, ``tags``, ``dataType``, ``data``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE = ["sourceDB", "_id", "ingestedAt", "tags", "dataType", "data"]


def clean_tags(tags: Column) -> Column:
    """Drop null and blank tags and repeated ones, keeping first occurrence."""
    return F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (F.length(F.trim(t)) > 0)))


def wrap_for_lake(df: DataFrame, source: str, tags: Sequence[str] = (), derived_tags: Column | None = None,
                  own_tags: Column | None = None, ingested_at: Column | None = None,
                  data_type: str | None = None, data: Column | None = None) -> DataFrame:
    """Add the envelope: source, ingest time (an existing one is kept, else
    the current time) and tags (the row's own, else the defaults, plus
    derived tags, cleaned)."""
    base_tags = F.array(*[F.lit(t) for t in tags]) if tags else F.array().cast("array<string>")
    chosen = F.coalesce(own_tags, base_tags) if own_tags is not None else base_tags
    all_tags = F.concat(chosen, derived_tags) if derived_tags is not None else chosen
    ts = F.coalesce(ingested_at, F.current_timestamp()) if ingested_at is not None else F.current_timestamp()
    return (df.withColumn("sourceDB", F.lit(source))
              .withColumn("ingestedAt", ts)
              .withColumn("tags", clean_tags(all_tags))
              .withColumn("dataType", F.lit(data_type).cast("string"))
              .withColumn("data", data if data is not None else F.to_json(F.struct(*df.columns))))


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name of differently shaped sources; missing
    columns are null and nothing is deduplicated."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def write_lake(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write the lake partitioned by source."""
    df.select(*ENVELOPE).write.mode(mode).partitionBy("sourceDB").parquet(path)
