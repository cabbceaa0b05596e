"""The backtest of recommended betas against separate runs per year end, on invented prices."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from betaframe.plans.backtest import blend_backtest, year_end_runs
from betaframe.plans.study import BetaStudy
from betaframe.sources.tables import StudyTables

STOCKS = ["S1", "S2", "S3", "S4", "S5"]
DAYS = [d for d in (dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(7 * 365)) if d.weekday() < 5]


@pytest.fixture(scope="module")
def inputs(spark):
    """Two studies: the second one's prices end in June 2020."""
    rng = np.random.default_rng(11)
    market = rng.normal(0, 0.01, len(DAYS))
    rows = []
    for study_id, last in ((1, DAYS[-1]), (2, dt.date(2020, 6, 30))):
        for at, name in enumerate(["INDEX", *STOCKS]):
            moves = market if name == "INDEX" else (0.5 + 0.3 * at) * market + rng.normal(0, 0.004, len(DAYS))
            prices = 100 * np.cumprod(1 + moves)
            rows += [(study_id, name, day, float(p), name == "INDEX") for day, p in zip(DAYS, prices) if day <= last]
    prices = spark.createDataFrame(rows, "study_id long, series string, obs_date date, price double, is_benchmark boolean")
    studies = spark.createDataFrame([(i, f"sheet{i}", "INDEX") for i in (1, 2)], "study_id long, sheet string, benchmark string")
    members = [(10 * i + at, i, at, "peer" if at else "target", name, name, 0.25) for i in (1, 2) for at, name in enumerate(STOCKS)]
    members = spark.createDataFrame(
        members, "member_id long, study_id long, ordinal int, role string, series string, company string, tax_rate double"
    )
    capital = spark.createDataFrame(
        [(i, name, 0.8, 0.2, 0.25) for i in (1, 2) for name in STOCKS],
        "study_id long, company string, equity_ratio double, debt_ratio double, debt_to_equity double",
    )
    return StudyTables.without_quotes(studies, members), prices.cache(), capital


def test_runs_of_past_years_read_the_prices_of_the_study(inputs):
    tables, prices, capital = inputs
    study = BetaStudy(tables, prices=prices, capital=capital)
    runs = year_end_runs(study)
    assert set(study.clean.inputFiles()) <= set(runs.clean.inputFiles())
    ends = runs.clean.groupBy("study_id").agg(F.max("obs_date").alias("last"), F.max("next_date").alias("next"))
    assert all(r.last == r.next and r.last.year <= r.study_id.year for r in ends.collect())


def test_one_plan_equals_a_run_for_each_year_end(inputs):
    tables, prices, capital = inputs
    found = {(r.study_id, r.year, r.approach): r for r in blend_backtest(BetaStudy(tables, prices=prices, capital=capital)).collect()}
    # Year ends 2015 to 2021 lie three years apart in four cases; 2020 of the second study is not complete.
    assert {key[:2] for key in found} == {(1, 2015), (1, 2016), (1, 2017), (1, 2018), (2, 2015), (2, 2016)}
    assert len(found) == 6 * 5

    def run(year):
        return BetaStudy(tables, prices=prices.filter(F.year("obs_date") <= year), capital=capital)

    realised = {r.study_id: r.beta_3y for r in run(2019).betas.filter("series = 'S1'").collect()}
    for blend in run(2016).blends.collect():
        row = found[blend.study_id, 2016, blend.approach]
        assert row.beta == pytest.approx(blend.beta, rel=1e-12)
        assert row.realised_beta == pytest.approx(realised[blend.study_id], rel=1e-12)
        assert row.error == pytest.approx(row.beta - row.realised_beta, abs=1e-15)
