"""Keep every study's report current while its files keep arriving in a folder.

Each micro-batch first stores what arrived, as paths only, in a folder of its
own that a replayed batch overwrites. Then every study that got a file, and has
a price sheet and a capital file by now, is run from its newest files, and its
rows in the report table are replaced as a whole. The largest file_id is in
force whenever it arrives, so neither the order of arrival nor the batches
change the final table. Files must stay in the folder: a study is run again
from the other of its two files when one is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from betaframe.operators.report import REPORT_COLUMNS
from betaframe.params import DEFAULT_PARAMS, BetaParams
from betaframe.plans.pipeline import study_of_files
from betaframe.plans.upsert import StudyTable
from betaframe.sources.delivered import BINARY_FILE, deliveries, read_deliveries
from betaframe.sources.tables import StudyTables


def _report_table(spark: SparkSession, out_dir: str) -> StudyTable:
    return StudyTable(spark, f"{out_dir.rstrip('/')}/report", REPORT_COLUMNS)


def refresh_reports(batch: DataFrame, batch_id: int, studies: DataFrame, members: DataFrame, out_dir: str, params: BetaParams) -> None:
    """Run the studies that got files in ``batch`` and replace their reports."""
    spark, arrived = batch.sparkSession, f"{out_dir.rstrip('/')}/arrived"
    deliveries(batch).write.mode("overwrite").parquet(f"{arrived}/batch_id={batch_id}")
    seen = spark.read.parquet(arrived).filter(F.col("batch_id") <= batch_id)
    touched = seen.filter(F.col("batch_id") == batch_id).select("study_id").distinct()
    newest = (
        seen.join(touched, "study_id", "left_semi")
        .join(studies.select("study_id"), "study_id", "left_semi")
        .groupBy("study_id", "kind")
        .agg(F.max_by("path", "file_id").alias("path"))
        .groupBy("study_id")
        .agg(F.collect_list("path").alias("paths"))
        .filter(F.size("paths") == 2)
    )
    # Two paths for each study of the batch, which holds a bounded number of files.
    runs = newest.collect()
    if not runs:
        return
    ids = spark.createDataFrame([(run.study_id,) for run in runs], "study_id long")
    files = read_deliveries(spark, [path for run in runs for path in run.paths])
    tables = StudyTables.without_quotes(studies.join(ids, "study_id", "left_semi"), members.join(ids, "study_id", "left_semi"))
    study = study_of_files(files, tables, params)
    _report_table(spark, out_dir).upsert(ids, study.report)
    study.release()


def start_folder_refresh(
    spark: SparkSession,
    folder: str,
    studies: DataFrame,
    members: DataFrame,
    out_dir: str,
    params: BetaParams = DEFAULT_PARAMS,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start refreshing the report table from the files below ``folder``.

    See :mod:`betaframe.sources.delivered` for their paths. ``out_dir`` holds
    the report table, the list of arrived files and the stream's checkpoint;
    reusing it resumes a stopped refresh. With ``available_now`` the files
    present are processed and the query stops.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("recursiveFileLookup", True)
    stream = reader.option("maxFilesPerTrigger", max_files_per_trigger).load(folder).select("path")
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: refresh_reports(batch, batch_id, studies, members, out_dir, params)
    ).option("checkpointLocation", f"{out_dir.rstrip('/')}/_stream_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def refreshed_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current contents of the report table kept by the refresh."""
    return _report_table(spark, out_dir).read()
