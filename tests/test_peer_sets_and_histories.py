"""Peer sets, rolling betas, agreed prices, delivered files and weekday tables on small invented rows."""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from betaframe.operators import betas as B
from betaframe.operators import comparables as C
from betaframe.operators import regression as G
from betaframe.plans import jobs
from betaframe.sources import quotes as Q

DAY = dt.date(2020, 1, 6)  # a Monday


def test_consolidated_price_is_the_most_frequent_one(spark):
    rows = [(1, "A", 5.0), (2, "A", 5.0), (3, "A", 6.0), (1, "B", 2.0), (4, "B", 3.0), (9, "C", 7.0)]
    clean = spark.createDataFrame([(s, n, DAY, p) for s, n, p in rows], "study_id long, series string, obs_date date, price double")
    got = {r.series: (r.price, r.n_studies, r.n_prices, round(r.spread_pct, 6)) for r in Q.consolidated_prices(clean).collect()}
    assert got == {"A": (5.0, 3, 2, 20.0), "B": (3.0, 2, 2, 50.0), "C": (7.0, 1, 1, 0.0)}


def test_peer_sets_ignore_repeats_targets_and_strangers(spark):
    members = spark.createDataFrame(
        [(1, 7, "target"), (2, 7, "peer"), (3, 7, "peer"), (4, 8, "peer")], "member_id long, study_id long, role string"
    )
    studies = spark.createDataFrame([(7,), (8,)], "study_id long")
    entries = [(7, "a", 2), (7, "a", 2), (7, "a", 3), (7, "b", 1), (7, "b", 4), (8, "c", 4), (9, "d", 2)]
    groups = spark.createDataFrame(entries, "study_id long, peer_group string, member_id long")
    relevered = spark.createDataFrame([(2, 7, 0.5, 1.0), (3, 7, 1.0, 3.0)], "member_id long, study_id long, asset_beta double, relevered_beta double")
    targets = spark.createDataFrame([(7, "T", 1.0)], "study_id long, target_series string, own double")
    rows = C.peer_group_betas(groups, studies, members, relevered, targets).collect()
    got = {r.peer_group: tuple(r)[2:] for r in rows}
    assert set(got) == {"a", "b", "c"}
    assert got["a"] == pytest.approx((2, 1.0, 2, 0.75, 2.0, 2.0, 1.0, 1.3, 30.0))
    assert got["b"] == (0, 1.0, 0, None, None, None, None, None, None)
    assert got["c"] == (1, None, 0, None, None, None, None, None, None)


def test_rolling_beta_equals_a_regression_of_each_window(spark):
    # One stock on Mondays; the third week has no usable date.
    market = [0.01, -0.02, None, 0.03, 0.01, -0.01]
    stock = [0.02, -0.03, None, 0.05, 0.01, -0.04]
    weeks = [(DAY + dt.timedelta(days=7 * i), m, s) for i, (m, s) in enumerate(zip(market, stock))]
    returns = [(1, 0, "S", d, s or 0.9, False) for d, _, s in weeks] + [(1, 0, "M", d, m or 0.9, True) for d, m, _ in weeks]
    returns = spark.createDataFrame(returns, "study_id long, weekday int, series string, obs_date date, ret double, is_benchmark boolean")
    verdicts = spark.createDataFrame(
        [(1, 0, d, None if m else "outlier", m or 0.9) for d, m, _ in weeks],
        "study_id long, weekday int, obs_date date, drop_reason string, mkt_ret double",
    )
    rows = sorted(B.rolling_betas(returns, verdicts, weeks=4, min_obs=2).collect(), key=lambda r: r.week_end)
    expected = []
    for end in range(len(weeks)):
        pairs = [(m, s) for _, m, s in weeks[max(0, end - 3) : end + 1] if m]
        if len(pairs) >= 2:
            slope = statistics.linear_regression(*zip(*pairs)).slope
            expected.append((DAY + dt.timedelta(days=7 * end + 6), slope, len(pairs)))
    assert [r.week_end for r in rows] == [e[0] for e in expected]
    assert [r.beta for r in rows] == pytest.approx([e[1] for e in expected])
    assert [(r.n_weekdays, r.observations) for r in rows] == [(1, e[2]) for e in expected]


def test_studies_from_files_equal_studies_from_tables(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        files = jobs.study_from_files(spark, folder, scratch)
    tables = jobs.study_beta_report(spark, folder).join(files.select("study_id").distinct(), "study_id", "left_semi")
    keys = ["study_id", "row_type", "name", "ordinal", F.round("weighted_beta", 9), F.round("relevered_beta", 9)]
    files, tables = files.select(*keys), tables.select(*keys)
    assert files.count() == tables.count() > 0 and files.exceptAll(tables).isEmpty()


FITS = "study_id long, series string, horizon int, weekday int, beta double, r_squared double, observations long"


def test_residuals_of_a_line_through_three_points(spark):
    pairs = [(1, 3, 0, "A", DAY + dt.timedelta(days=7 * i), y, x) for i, (x, y) in enumerate([(0.0, 0.0), (0.1, 0.3), (0.2, 0.0)])]
    pairs = spark.createDataFrame(pairs, "study_id long, horizon int, weekday int, series string, obs_date date, ret double, mkt_ret double")
    fits = G.ols_fits(G.regression_moments(pairs))
    rows = sorted(G.ols_residuals(pairs, fits).collect(), key=lambda r: r.obs_date)
    assert [r.fitted for r in rows] == pytest.approx([0.1] * 3)
    assert [r.residual for r in rows] == pytest.approx([-0.1, 0.2, -0.1])
    assert {round(r.mse, 12) for r in rows} == {0.02}
