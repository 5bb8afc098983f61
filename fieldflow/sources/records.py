"""Reading JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_records(spark: SparkSession, path: str, schema: StructType | str, array_files: bool = True) -> DataFrame:
    """Read JSON records with an explicit schema (no inference).

    ``array_files`` reads files that each hold one JSON array of records
    (a file is then parsed by one task, so such files should be many and
    small); otherwise the input is JSON Lines, which splits freely.
    """
    reader = spark.read.schema(schema)
    if array_files:
        reader = reader.option("multiLine", True)
    return reader.json(path)
