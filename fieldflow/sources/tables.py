"""Reading the project's Parquet tables.

Every table is one Parquet dataset ``<base>/<name>.parquet``. Readers
select only the columns a job needs, so the scan's ReadSchema is pruned
and filters on plain columns are pushed into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldflow.session import prepare


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` under folder ``base``, optionally pruned to ``columns``."""
    prepare(spark)
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


READING_COLUMNS = ["reading_id", "sensor_id", "ts_utc", "soil_moisture", "temp_c", "battery_v"]
SENSOR_COLUMNS = ["sensor_id", "device_id", "farm_id", "farm_code", "crop", "lat", "lon",
                  "model", "updated_at"]


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "readings", READING_COLUMNS)


def sensors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensors", SENSOR_COLUMNS)
