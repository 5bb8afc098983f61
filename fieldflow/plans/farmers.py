"""Farmer documents: relational farmers, profiles and harvests nested into
one document per farmer.

Children are grouped per farmer first (partial aggregation), then
left-joined to the farmers, so farmers without children keep empty arrays
and children of unknown farmers appear nowhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.operators import joins
from fieldflow.operators.enrich import sha256_text
from fieldflow.session import scratch_dir
from fieldflow.sources import tables

HARVEST_FIELDS = ["harvest_id", "crop", "yield_kg", "harvested_on"]


def farmers(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "farmers", ["farmer_id", "name", "region"])


def profiles(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "farmer_profiles", ["farmer_id", "phone"])


def harvests(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "harvests", ["farmer_id"] + HARVEST_FIELDS)


def with_profile(f: DataFrame, p: DataFrame) -> DataFrame:
    return joins.embed_one(f, p, "farmer_id", "profile", ["phone"])


def with_harvests(f: DataFrame, h: DataFrame) -> DataFrame:
    return joins.embed_many(f, h, "farmer_id", "harvests", HARVEST_FIELDS, totals={
        "total_yield_kg": F.sum(F.coalesce(F.col("yield_kg"), F.lit(0))).cast("long"),
    })


def embed_farmer_profile(spark: SparkSession, base: str) -> DataFrame:
    """Every farmer with its contact profiles as a sorted array."""
    return with_profile(farmers(spark, base), profiles(spark, base)).select(
        "farmer_id", "name", "region", "profile")


def embed_farmer_harvests(spark: SparkSession, base: str) -> DataFrame:
    """Every farmer with its harvests, their count and the yield total."""
    out = with_harvests(farmers(spark, base), harvests(spark, base))
    return out.select("farmer_id", "name", "region", "harvests",
                      F.size("harvests").cast("int").alias("harvest_count"), "total_yield_kg")


def farmer_documents(f: DataFrame, p: DataFrame, h: DataFrame, sync_time: str | None = None) -> DataFrame:
    docs = with_harvests(with_profile(f, p), h)
    body = F.to_json(F.struct("farmer_id", "name", "region", "profile", "harvests", "total_yield_kg"))
    metadata = F.create_map(
        F.lit("source_tables"), F.lit("farmers,farmer_profiles,harvests"),
        F.lit("sync_time_utc"), (F.lit(sync_time) if sync_time else F.date_format(F.current_timestamp(),
                                                                                  "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.lit("checksum_sha256"), sha256_text(body),
    )
    return docs.select("farmer_id", "name", "region", "profile", "harvests", "total_yield_kg",
                       metadata.alias("metadata"))


def nest_farmer_documents(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """One farmer document with profile, harvests, yield total and
    provenance, written as JSON documents and read back."""
    path = out_path or scratch_dir(spark, "farmer-docs")
    docs = farmer_documents(farmers(spark, base), profiles(spark, base), harvests(spark, base))
    docs.write.mode("overwrite").json(path)
    return spark.read.schema(docs.schema).json(path)


# --- the same results stated as DuckDB SQL (tables registered as views) ------

EMBED_FARMER_PROFILE_SQL = """
SELECT f.farmer_id, f.name, f.region,
       coalesce(p.profile, []::STRUCT(phone VARCHAR)[]) AS profile
FROM farmers f
LEFT JOIN (SELECT farmer_id, list({'phone': phone} ORDER BY phone NULLS FIRST) AS profile
           FROM farmer_profiles GROUP BY farmer_id) p ON p.farmer_id = f.farmer_id
"""

EMBED_FARMER_HARVESTS_SQL = """
SELECT f.farmer_id, f.name, f.region,
       coalesce(h.harvests, []::STRUCT(harvest_id BIGINT, crop VARCHAR, yield_kg BIGINT, harvested_on DATE)[])
         AS harvests,
       coalesce(h.n, 0)::INTEGER AS harvest_count, coalesce(h.total, 0)::BIGINT AS total_yield_kg
FROM farmers f
LEFT JOIN (SELECT farmer_id,
                  list({'harvest_id': harvest_id, 'crop': crop, 'yield_kg': yield_kg, 'harvested_on': harvested_on}
                       ORDER BY harvest_id) AS harvests,
                  count(*) AS n, sum(coalesce(yield_kg, 0)) AS total
           FROM harvests GROUP BY farmer_id) h ON h.farmer_id = f.farmer_id
"""
