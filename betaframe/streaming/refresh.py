"""Keep company betas current while quote cells keep arriving.

Quotes are read with Structured Streaming from a folder of Parquet files.
Every micro-batch is handled in ``foreachBatch``:

1. the batch's rows are stored under ``quotes_seen/batch_id=<n>``, written
   with overwrite, so a batch replayed after a stop replaces its own folder
   instead of adding a second copy;
2. the studies whose sheets received rows are recomputed in full from every
   row seen so far, because a late quote can change any return of its
   series;
3. their rows in the betas table are replaced as a whole
   (:class:`betaframe.plans.upsert.StudyTable`).

Spark's checkpoint of the streaming query records which files and batches
are done, so a restarted query resumes after the last committed batch.
Repeated deliveries of a ``quote_id`` are harmless: the cleaning step keeps
one price per study, series and date. Batch boundaries therefore never
change the final table, which equals the batch computation over all quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from betaframe.params import DEFAULT_PARAMS, BetaParams
from betaframe.plans.study import BetaStudy
from betaframe.plans.upsert import StudyTable
from betaframe.sources.tables import StudyTables

QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("series", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BETA_COLUMNS = ["study_id", "series", "beta_10y", "beta_5y", "beta_3y", "weighted_beta"]


class BetaRefresher:
    """The ``foreachBatch`` handler that upserts the betas of touched studies."""

    def __init__(self, studies: DataFrame, members: DataFrame, out_dir: str, params: BetaParams = DEFAULT_PARAMS):
        self.studies = studies
        self.members = members
        self.out_dir = out_dir.rstrip("/")
        self.params = params

    @property
    def seen_path(self) -> str:
        return f"{self.out_dir}/quotes_seen"

    def table(self, spark: SparkSession) -> StudyTable:
        return StudyTable(spark, f"{self.out_dir}/betas", BETA_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select(*QUOTES_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{self.seen_path}/batch_id={batch_id}")
        stored = spark.read.parquet(f"{self.seen_path}/batch_id={batch_id}")
        touched = self.studies.join(stored.select("sheet").distinct(), "sheet", "left_semi")
        ids = touched.select("study_id")
        if ids.isEmpty():
            return
        # Folders of later batches can only be left over from an earlier run
        # of the same checkpoint; they are not part of this batch's state.
        seen = spark.read.parquet(self.seen_path).filter(F.col("batch_id") <= batch_id).select(*QUOTES_SCHEMA.fieldNames())
        quotes = seen.join(touched.select("sheet"), "sheet", "left_semi")
        empty_capital = spark.createDataFrame([], "row_id bigint, study_id bigint, line_no int, company_text string, ev_text string, dv_text string")
        tables = StudyTables(quotes, touched, self.members.join(ids, "study_id", "left_semi"), empty_capital)
        betas = BetaStudy(tables, self.params).betas
        self.table(spark).upsert(ids, betas)


def start_beta_refresh(
    spark: SparkSession,
    source_dir: str,
    studies: DataFrame,
    members: DataFrame,
    out_dir: str,
    params: BetaParams = DEFAULT_PARAMS,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming refresh of company betas from quote files in ``source_dir``.

    ``out_dir`` holds the stored quotes, the betas table and the streaming
    checkpoint; reusing it resumes a stopped refresh. With
    ``available_now`` the query processes the files present and stops.
    """
    reader = spark.readStream.schema(QUOTES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(BetaRefresher(studies, members, out_dir, params)).option(
        "checkpointLocation", f"{out_dir.rstrip('/')}/_stream_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def refreshed_betas(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current contents of the betas table kept by the refresh."""
    return StudyTable(spark, f"{out_dir.rstrip('/')}/betas", BETA_COLUMNS).read()
