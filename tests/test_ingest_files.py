"""The ingestion job's files: the clean table and the quarantine as written."""

import glob
import os

import duckdb
import pytest

from betaframe.plans import pipeline
from betaframe.plans.reference_sql import reference_sql
from betaframe.sources import quotes as Q
from betaframe.sources.tables import TABLE_NAMES, StudyTables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def ingested(request, spark, data_root):
    import tempfile

    folder = os.path.join(data_root, request.param)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clean = pipeline.ingest_quotes(StudyTables.read(spark, folder), out)
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return spark, clean, out, con


def _rows(con, name):
    return con.execute(reference_sql(name)).fetchall()


def test_clean_table_matches_reference(ingested):
    spark, clean, out, con = ingested
    assert clean.columns == ["study_id", "series", "obs_date", "price", "is_benchmark"]
    assert_same_rows([tuple(r) for r in clean.collect()], _rows(con, "quote_ingest"), clean.columns)


def test_quarantine_matches_reference(ingested):
    spark, clean, out, con = ingested
    rejected = spark.read.parquet(f"{out}/rejected_quotes")
    cols = ["quote_id", "study_id", "series", "row_no", "date_text", "price_text", "reason"]
    got = [tuple(r) for r in rejected.select(*cols).collect()]
    assert_same_rows(got, _rows(con, "rejected_quotes"), cols)
    assert rejected.select("quote_id").distinct().count() == rejected.count()


def test_every_in_force_cell_is_kept_or_rejected(ingested, data_root, request):
    spark, clean, out, con = ingested
    folder = os.path.join(data_root, request.node.callspec.params["ingested"])
    t = StudyTables.read(spark, folder)
    in_force = Q.in_force_cells(t.quotes, t.studies, t.members).select("quote_id", "study_id").distinct().count()
    n_rejected = spark.read.parquet(f"{out}/rejected_quotes").count()
    assert n_rejected + clean.count() == in_force


def test_one_file_per_study_folder(ingested):
    spark, clean, out, con = ingested
    folders = glob.glob(f"{out}/clean_prices/study_id=*")
    assert len(folders) == clean.select("study_id").distinct().count()
    for f in folders:
        assert len(glob.glob(f"{f}/*.parquet")) == 1
