"""Sink for the per-study report CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report_csv(lines: DataFrame, path: str) -> None:
    """Write one CSV file per study under ``path/study_id=<id>/``, overwriting.

    ``lines`` holds ``study_id, line_no, line`` as made by
    :func:`betaframe.operators.report.report_lines`. All lines of a study are
    sent to one task and sorted by line number, so each study gets exactly one
    file with its header first.
    """
    (
        lines.repartition("study_id")
        .sortWithinPartitions("study_id", "line_no")
        .select("study_id", F.col("line").alias("value"))
        .write.mode("overwrite")
        .partitionBy("study_id")
        .text(path)
    )
