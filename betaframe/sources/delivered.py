"""Price sheets and capital-structure CSV files read by path.

Deliveries lie in one folder as ``study_id=<id>/<kind>/<file_id>.csv``, where
``kind`` is ``prices`` or ``capital``. A file's path says all about it, so the
files themselves are only opened for the studies that are run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What Spark's binaryFile source returns; a stream needs it stated.
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"
DELIVERY = r"study_id=(-?\d+)/(prices|capital)/(\d+)\.csv$"


def delivery_path(study_id: int, kind: str, file_id: int) -> str:
    """Where a delivery belongs, below the folder of all deliveries."""
    return f"study_id={study_id}/{kind}/{file_id}.csv"


def study_file(spark: SparkSession, path: str, study_id: int, kind: str, file_id: int) -> DataFrame:
    """One file at any path as a row of ``file_id, study_id, kind, body``."""
    values = (F.lit(file_id).cast("long").alias("file_id"), F.lit(study_id).cast("long").alias("study_id"), F.lit(kind).alias("kind"))
    return spark.read.format("binaryFile").load(path).select(*values, F.col("content").alias("body"))


def deliveries(files: DataFrame) -> DataFrame:
    """``path, file_id, study_id, kind`` of the delivered files among ``files``; others are passed over."""
    part = [F.regexp_extract("path", DELIVERY, group) for group in (1, 2, 3)]
    named = files.filter(F.col("path").rlike(DELIVERY))
    return named.select("path", part[2].cast("long").alias("file_id"), part[0].cast("long").alias("study_id"), part[1].alias("kind"))


def read_deliveries(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Delivered files with their bytes: ``file_id, study_id, kind, body``.

    ``paths`` is the folder of all deliveries, or a list of files in it.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return deliveries(files).join(files.select("path", F.col("content").alias("body")), "path").drop("path")
