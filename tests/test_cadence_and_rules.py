"""Cadence passes, return spans and the boundaries of every threshold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from betaframe.operators import panel as P
from betaframe.operators import returns as T
from betaframe.operators import sampling as S
from betaframe.params import DEFAULT_PARAMS
from betaframe.sources import quotes as Q

MONDAY = dt.date(2015, 1, 5)
CASES = {
    1: ([0, 1, 2, 3], [0, 1, 2, 3], [7, 7, 7], 0),
    2: ([0, 1, 2, 4, 5, 6, 7], [0, 1, 2, 6, 7], [7, 7, 28, 7], 1),
    3: ([0, 2, 3, 4, 5], [0, 4, 5], [28, 7], 0),
    4: ([0, 2, 4], [], [], None),
}


def week(k):
    return MONDAY + dt.timedelta(days=7 * k)


@pytest.fixture(scope="module")
def cadence(spark):
    windows = spark.createDataFrame(
        [(sid, 3, week(k)) for sid, (weeks, *_rest) in CASES.items() for k in weeks],
        "study_id bigint, horizon int, obs_date date",
    )
    samples = S.weekday_samples(windows)
    panel = spark.createDataFrame(
        [(sid, s, week(k), 100.0 + k, False, s == "B") for sid, (weeks, *_r) in CASES.items() for k in weeks for s in ("A", "B")],
        "study_id bigint, series string, obs_date date, price double, is_filled boolean, is_benchmark boolean",
    )
    returns = T.weekly_returns(panel, samples)
    counts = spark.createDataFrame([(sid, 2, 1) for sid in CASES], "study_id bigint, n_series bigint, n_stocks bigint")
    return samples, returns, counts


def test_two_cadence_passes(cadence):
    samples = cadence[0].collect()
    for sid, (_w, kept, _s, _a) in CASES.items():
        got = sorted((r.obs_date - MONDAY).days // 7 for r in samples if r.study_id == sid)
        assert got == kept, sid


def test_return_spans(cadence):
    rows = cadence[1].filter(F.col("series") == "A").collect()
    for sid, (_w, _k, spans, _a) in CASES.items():
        got = [r.span_days for r in sorted((r for r in rows if r.study_id == sid), key=lambda r: r.obs_date)]
        assert got == spans, sid


def test_cadence_audit(cadence):
    _, returns, counts = cadence
    got = {r.study_id: r.n_irregular for r in T.cadence_audit(returns, counts).collect()}
    assert got == {sid: a for sid, (_w, _k, _s, a) in CASES.items() if a is not None}


def test_price_and_date_bounds(spark):
    cells = spark.createDataFrame(
        [
            (1, 1, "05/01/2015", "0.01"),
            (2, 2, "06/01/2015", "999999.99"),
            (3, 3, "07/01/2015", "0"),
            (4, 4, "08/01/2015", "1000000"),
            (5, 5, "1/1/2015", "5"),
            (6, 6, "31/12/2014", "5"),
            (7, 7, "31/02/2016", "5"),
            (8, 8, "2015-01-09", "5"),
            (9, 9, "09/01/2015", "NaN"),
            (10, 10, "09/01/2015", "1,234.5"),
            (11, 11, " 12/01/2015\t", " 7.5 "),
            (12, 12, "13/01/2015", "inf"),
            (13, 13, "13/01/2015", "#N/A N/A"),
            (14, 14, None, "5"),
            (15, 15, "14/01/2015", "-3"),
        ],
        "quote_id bigint, row_no int, date_text string, price_text string",
    ).withColumn("study_id", F.lit(0).cast("bigint")).withColumn("series", F.lit("A")).withColumn("is_benchmark", F.lit(False))
    got = {r.quote_id: r.reason for r in Q.classify_cells(cells).collect()}
    assert got == {
        1: None, 2: None, 3: "out_of_bounds", 4: "out_of_bounds", 5: None, 6: "before_start", 7: "bad_date",
        8: "bad_date", 9: "bad_price", 10: "bad_price", 11: None, 12: "bad_price", 13: "bad_price",
        14: "bad_date", 15: "out_of_bounds",
    }


def test_repeated_date_keeps_larger_row(spark):
    cells = spark.createDataFrame(
        [(1, 3, "05/01/2015", "10"), (2, 9, "5/1/2015", "11"), (2, 9, "5/1/2015", "11")],
        "quote_id bigint, row_no int, date_text string, price_text string",
    ).withColumn("study_id", F.lit(0).cast("bigint")).withColumn("series", F.lit("A")).withColumn("is_benchmark", F.lit(False))
    classified = Q.classify_cells(cells)
    clean = Q.clean_prices(classified)
    assert [(r.price, r.row_no) for r in clean.collect()] == [(11.0, 9)]
    assert {(r.quote_id, r.reason) for r in Q.rejected_quotes(classified, clean).collect()} == {(1, "superseded")}


def test_short_series_threshold(spark):
    rows = [(0, "A", MONDAY + dt.timedelta(days=i), 1.0, False) for i in range(51)]
    rows += [(0, "B", MONDAY + dt.timedelta(days=i), 1.0, False) for i in range(50)]
    clean = spark.createDataFrame(rows, "study_id bigint, series string, obs_date date, price double, is_benchmark boolean")
    got = {r.series: r.kept for r in P.short_series(clean).collect()}
    assert got == {"A": True, "B": False}


def test_coverage_needs_benchmark_and_five_stocks(spark):
    d = [MONDAY + dt.timedelta(days=i) for i in range(4)]
    rows = [(0, "M", d[1], 1.0, True)]
    for j, s in enumerate("ABCDE"):
        rows.append((0, s, d[0] if j < 4 else d[2], 1.0, False))
    rows.append((0, "A", d[3], 2.0, False))
    kept = spark.createDataFrame(rows, "study_id bigint, series string, obs_date date, price double, is_benchmark boolean")
    cal = P.study_calendar(kept)
    steps = P.price_steps(kept, cal)
    cov = {r.obs_date: (r.n_stocks_priced, r.has_benchmark, r.kept) for r in P.coverage_dates(steps, cal).collect()}
    assert cov == {d[0]: (4, False, False), d[1]: (4, True, False), d[2]: (5, True, True), d[3]: (5, True, True)}
    panel = P.study_panel(steps, cal, P.panel_start(P.coverage_dates(steps, cal)))
    a = {r.obs_date: (r.price, r.is_filled) for r in panel.filter("series = 'A'").collect()}
    assert a == {d[2]: (1.0, True), d[3]: (2.0, False)}


def test_three_year_window_on_leap_day(spark):
    dates = spark.createDataFrame(
        [(0, dt.date(2021, 2, 27)), (0, dt.date(2021, 2, 28)), (0, dt.date(2024, 2, 29))], "study_id bigint, obs_date date"
    )
    got = {r.obs_date for r in S.window_dates(dates, DEFAULT_PARAMS.with_(horizons=(3,))).collect()}
    assert got == {dt.date(2021, 2, 28), dt.date(2024, 2, 29)}


def _verdict(spark, stock_rets, bench_ret, n_series=None):
    rows = [(0, 3, 0, f"S{i}", MONDAY, r, 7, False) for i, r in enumerate(stock_rets)]
    if bench_ret is not None:
        rows.append((0, 3, 0, "M", MONDAY, bench_ret, 7, True))
    returns = spark.createDataFrame(
        rows, "study_id bigint, horizon int, weekday int, series string, obs_date date, ret double, span_days int, is_benchmark boolean"
    )
    n_stocks = len(stock_rets) if n_series is None else n_series - 1
    counts = spark.createDataFrame([(0, n_stocks + 1, n_stocks)], "study_id bigint, n_series bigint, n_stocks bigint")
    return T.date_verdicts(returns, counts).collect()[0].drop_reason


def test_date_rules(spark):
    assert _verdict(spark, [0.01] * 8, 0.01) is None
    assert _verdict(spark, [0.01] * 8, 0.01, n_series=10) == "incomplete"
    assert _verdict(spark, [-0.499, 0.999] + [0.01] * 6, 0.01) is None
    assert _verdict(spark, [-0.5] + [0.01] * 7, 0.01) == "outlier"
    assert _verdict(spark, [1.0] + [0.01] * 7, 0.01) == "outlier"
    assert _verdict(spark, [0.01] * 8, 0.0001) is None
    assert _verdict(spark, [0.01] * 8, -0.00009) == "flat_benchmark"
    assert _verdict(spark, [0.0] * 4 + [0.01] * 4, 0.01) is None
    assert _verdict(spark, [0.0] * 5 + [0.01] * 3, 0.01) == "stale"
    assert _verdict(spark, [0.0] * 4 + [0.01] * 5, 0.01) is None
    assert _verdict(spark, [0.0] * 5 + [0.01] * 4, 0.01) == "stale"


def test_min_obs(spark):
    rows = [(0, 3, 0, MONDAY + dt.timedelta(days=7 * i), None) for i in range(20)]
    rows += [(0, 3, 1, MONDAY + dt.timedelta(days=7 * i + 1), None) for i in range(19)]
    rows += [(0, 3, 1, MONDAY + dt.timedelta(days=7 * 30 + 1), "stale")]
    verdicts = spark.createDataFrame(rows, "study_id bigint, horizon int, weekday int, obs_date date, drop_reason string")
    got = {r.weekday: (r.n_dates, r.kept) for r in T.min_obs_samples(verdicts).collect()}
    assert got == {0: (20, True), 1: (19, False)}
