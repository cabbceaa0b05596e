"""Upserts, resumable batches, the streaming refresh and the report CSV files."""

import glob
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from betaframe.operators import report as R
from betaframe.params import DEFAULT_PARAMS
from betaframe.plans import pipeline
from betaframe.plans.study import BetaStudy
from betaframe.plans.upsert import StudyTable
from betaframe.sources.report_csv import write_report_csv
from betaframe.sources.tables import StudyTables
from tests.compare import assert_same_rows
from betaframe.streaming.refresh import QUOTES_SCHEMA, refreshed_betas, start_beta_refresh


def test_study_table_replaces_whole_studies(spark, scratch):
    cols = ["study_id", "name", "value"]
    table = StudyTable(spark, os.path.join(scratch, "t"), cols)

    def rows(data):
        return spark.createDataFrame(data, "study_id bigint, name string, value double")

    def ids(*study_ids):
        return spark.createDataFrame([(i,) for i in study_ids], "study_id bigint")

    table.upsert(ids(1, 2), rows([(1, "a", 1.0), (1, "b", 2.0), (2, "c", 3.0)]))
    table.upsert(ids(1, 3), rows([(1, "z", 9.0), (3, "d", 4.0), (2, "ignored", 0.0)]))
    table.upsert(ids(2), rows([]))
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [(1, "z", 9.0), (3, "d", 4.0)]


def test_report_csv_round_trip(spark, scratch):
    report = spark.createDataFrame(
        [
            (7, 1, "AAA Equity", "Target", 0.1, 1e-05, 1.2345678901234567, 0.3, None, "ols"),
            (7, 1003, "BLENDED_70_30", "Recommendation", None, None, None, 2.0 / 3.0, None, "Combined"),
        ],
        "study_id bigint, ordinal int, name string, row_type string, beta_10y double, beta_5y double, beta_3y double, "
        "weighted_beta double, relevered_beta double, method string",
    )
    lines = R.report_lines(report)
    out = os.path.join(scratch, "csv")
    write_report_csv(lines, out)
    write_report_csv(lines, out)
    files = glob.glob(os.path.join(out, "study_id=7", "part-*"))
    assert len(files) == 1
    text = open(files[0]).read().splitlines()
    assert text[0] == R.CSV_HEADER
    assert text[1] == "AAA Equity,Target,0.1,1e-05,1.2345678901234567,0.3,N/A,ols"
    parsed = text[2].split(",")
    assert parsed[2] == "N/A" and float(parsed[5]) == 2.0 / 3.0


@pytest.fixture(scope="module")
def small_tables(spark, data_root):
    return StudyTables.read(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def expected(small_tables):
    s = BetaStudy(small_tables)
    return {"report": sorted(tuple(r) for r in s.report.collect()), "betas": sorted(tuple(r) for r in s.betas.collect())}


def test_batches_resume_without_loss_or_doubling(spark, small_tables, expected, scratch):
    out = os.path.join(scratch, "batches")
    first = pipeline.run_in_batches(small_tables, out, n_batches=3, stop_after=1)
    assert first.count() >= 1
    status = pipeline.run_in_batches(small_tables, out, n_batches=3)
    assert sorted(r.study_id for r in status.collect()) == sorted(r.study_id for r in small_tables.studies.collect())
    report = [tuple(r) for r in pipeline.batch_report(spark, out).collect()]
    assert_same_rows(report, expected["report"], R.REPORT_COLUMNS, rel=1e-12)


def test_stream_refresh_matches_batch(spark, small_tables, expected, scratch):
    source = os.path.join(scratch, "source")
    out = os.path.join(scratch, "state")
    q = small_tables.quotes.select(*QUOTES_SCHEMA.fieldNames())
    cut = F.lit("2020-01-01").cast("timestamp")
    q.filter(F.col("loaded_at") < cut).coalesce(1).write.parquet(os.path.join(source, "a"))
    start_beta_refresh(spark, os.path.join(source, "*"), small_tables.studies, small_tables.members, out).awaitTermination()
    q.filter(F.col("loaded_at") >= cut).coalesce(1).write.parquet(os.path.join(source, "b"))
    start_beta_refresh(spark, os.path.join(source, "*"), small_tables.studies, small_tables.members, out).awaitTermination()
    got = [tuple(r) for r in refreshed_betas(spark, out).collect()]
    assert_same_rows(got, expected["betas"], ["study_id", "series", "b10", "b5", "b3", "w"], rel=1e-12)


def test_study_without_capital_lines_keeps_its_report(spark, small_tables, expected, scratch):
    """Its target and five recommendations stay, in every job that reports, under the method that was run."""
    with_target = {r[0] for r in expected["report"] if r[3] == "Target"}
    study = min(with_target)
    tables = pipeline.restrict_to_studies(small_tables, small_tables.studies.filter(F.col("study_id") == study))
    tables = replace(tables, capital_rows=tables.capital_rows.limit(0))
    params = DEFAULT_PARAMS.with_(method="moments")
    run = pipeline.run_analysis(tables, os.path.join(scratch, "run"), params)
    (status,) = run.status.collect()
    assert (status.status, status.n_peers) == ("no_peers", 0) and status.n_stocks >= 5
    rows = sorted((r.ordinal, r.name, r.method, r.weighted_beta) for r in run.report.collect())
    assert [r[2] for r in rows] == ["moments"] + ["Combined"] * 5
    assert [r[3] is None for r in rows] == [False, False, True, True, True, True]
    csv = pipeline.export_report_csv(run.study, os.path.join(scratch, "csv"))
    assert csv.count() == 7
    standing = pipeline.upsert_reports(tables, os.path.join(scratch, "table"), params=params)
    assert sorted((r.ordinal, r.name, r.method, r.weighted_beta) for r in standing.collect()) == rows
    pipeline.run_in_batches(tables, os.path.join(scratch, "batches"), n_batches=1, params=params)
    batches = pipeline.batch_report(spark, os.path.join(scratch, "batches"))
    assert sorted((r.ordinal, r.name, r.method, r.weighted_beta) for r in batches.collect()) == rows
    left_out = pipeline.run_analysis(tables, os.path.join(scratch, "strict"), params, skip_invalid=True)
    assert left_out.report.count() == 0
