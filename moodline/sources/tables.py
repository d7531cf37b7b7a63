"""Read the project's Parquet tables with their declared schemas.

A folder holds one ``<name>.parquet`` per table. Reading with a declared
schema skips inference, and the scan still prunes columns and pushes filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of ``base_dir`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
