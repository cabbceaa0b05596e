"""Readers for the raw study tables.

A beta study is defined by six tables, stored as Parquet files named after
the table in one folder:

* ``quotes``: one row per delivered date/price cell pair of a price sheet;
* ``studies``: one row per study, naming its sheet and market benchmark;
* ``members``: the companies of a study, target first, then peers;
* ``capital_rows``: the lines of each study's capital-structure CSV;
* ``sheet_files``: raw bytes of delivered price sheets;
* ``benchmarks``: the known market indices.

The readers only declare scans; Spark prunes columns and pushes filters down
to the Parquet files when the plan is built.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("quotes", "studies", "members", "capital_rows", "sheet_files", "benchmarks")


QUOTES_SCHEMA = (
    "quote_id long, sheet string, col_idx int, row_no int, series string, date_text string, price_text string, loaded_at timestamp"
)
CAPITAL_SCHEMA = "row_id long, study_id long, line_no int, company_text string, ev_text string, dv_text string"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@dataclass(frozen=True)
class StudyTables:
    """The raw inputs of a set of beta studies."""

    quotes: DataFrame
    studies: DataFrame
    members: DataFrame
    capital_rows: DataFrame
    sheet_files: DataFrame | None = None
    benchmarks: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "StudyTables":
        """Scan every study table in ``folder``; optional tables may be missing."""

        def optional(name: str) -> DataFrame | None:
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
            found = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
            return read_table(spark, folder, name) if found else None

        return cls(
            quotes=read_table(spark, folder, "quotes"),
            studies=read_table(spark, folder, "studies"),
            members=read_table(spark, folder, "members"),
            capital_rows=read_table(spark, folder, "capital_rows"),
            sheet_files=optional("sheet_files"),
            benchmarks=optional("benchmarks"),
        )

    @classmethod
    def without_quotes(cls, studies: DataFrame, members: DataFrame) -> "StudyTables":
        """Studies whose prices and capital lines come from elsewhere, such as delivered files."""
        spark = studies.sparkSession
        return cls(spark.createDataFrame([], QUOTES_SCHEMA), studies, members, spark.createDataFrame([], CAPITAL_SCHEMA))

    def with_quotes(self, quotes: DataFrame) -> "StudyTables":
        """The same studies over another set of quote cells."""
        return StudyTables(quotes, self.studies, self.members, self.capital_rows, self.sheet_files, self.benchmarks)


def write_by_study(df: DataFrame, path: str, within: tuple[str, ...]) -> None:
    """Write ``df`` as Parquet partitioned into one folder per ``study_id``, overwriting.

    Rows are first range-partitioned on ``study_id`` and the ``within``
    columns, so each task holds a contiguous run of studies and writes about
    one file per study, instead of every task writing a file for every study.
    Because the range key goes below the study, a study holding a large share
    of the rows is still split over several tasks.
    """
    (
        df.repartitionByRange("study_id", *within)
        .sortWithinPartitions("study_id", *within)
        .write.mode("overwrite")
        .partitionBy("study_id")
        .parquet(path)
    )
