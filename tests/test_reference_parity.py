"""Every result with reference SQL matches DuckDB over the same raw tables."""

import os

import duckdb
import pytest

from betaframe.plans import jobs
from betaframe.plans.reference_sql import FINAL_SELECTS, reference_sql
from betaframe.plans.study import BetaStudy
from betaframe.sources.tables import TABLE_NAMES, StudyTables
from tests.compare import assert_same_rows

DATASETS = ["odd", "sf0.01"]

# Tolerances: p-values from the closed-form series lose relative precision in the far tail.
ABS_TOL = {"beta_fits": 1e-9, "study_fits": 1e-9}


@pytest.fixture(scope="module")
def studies(spark, data_root):
    return {name: BetaStudy(StudyTables.read(spark, os.path.join(data_root, name))) for name in DATASETS}


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for name in DATASETS:
        con = duckdb.connect()
        for t in TABLE_NAMES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, name, t)}.parquet')")
        cons[name] = con
    return cons


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(FINAL_SELECTS))
def test_matches_reference_sql(studies, duck, dataset, name):
    df = jobs.study_result(studies[dataset], name)
    got = [tuple(r) for r in df.collect()]
    cur = duck[dataset].execute(reference_sql(name))
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert df.columns == want_cols, f"columns differ: {df.columns} vs {want_cols}"
    assert_same_rows(got, want, df.columns, abs_tol=ABS_TOL.get(name, 1e-12))
