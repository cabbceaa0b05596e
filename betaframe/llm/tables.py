"""Access to the corpus tables: Parquet files named after the table in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` (``documents``, ``pages``, ``embeddings``, ``labels``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
