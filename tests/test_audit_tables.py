"""Audit, diagnostic and comparison tables on small rows written by hand."""

import datetime as dt

import pytest

from betaframe.operators import betas as B
from betaframe.operators import comparables as C
from betaframe.operators import panel as P
from betaframe.operators import returns as T
from betaframe.operators import sampling as S
from betaframe.params import DEFAULT_PARAMS
from betaframe.sources import capital as K
from betaframe.sources import quotes as Q

MONDAY = dt.date(2020, 1, 6)
MEMBERS = "member_id long, study_id long, ordinal int, role string, series string, company string, tax_rate double"


def week(n, weekday=0):
    return MONDAY + dt.timedelta(days=7 * n + weekday)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=repr)


def test_chart_labels_are_first_words(spark):
    peers = [(1, "Żelazo Mining Inc", 1.0, 2.0), (1, "Acme", 0.5, 0.6), (1, "Tab\tbed Ltd", 0.1, None)]
    found = C.peer_comparison(spark.createDataFrame(peers, "study_id long, company string, original_beta double, relevered_beta double"))
    assert rows(found, "label", "measure", "beta") == [
        ("Acme", "original", 0.5), ("Acme", "relevered", 0.6), ("Tab", "original", 0.1), ("Tab", "relevered", None),
        ("Żelazo", "original", 1.0), ("Żelazo", "relevered", 2.0),
    ]


@pytest.fixture(scope="module")
def sheet(spark):
    """A sheet with two columns headed S and one each for the index, a stranger and a header in other case."""
    cells = [
        (1, "a.csv", 0, 1, "S", "1/1/2020"), (2, "a.csv", 0, 2, "S", "2/1/2020"), (3, "a.csv", 0, 3, "S", "bad"),
        (4, "a.csv", 4, 1, "S", "2/1/2020"), (4, "a.csv", 4, 1, "S", "2/1/2020"), (5, "a.csv", 2, 1, "IDX", "1/1/2020"),
        (6, "a.csv", 6, 1, "STRANGER", "1/1/2020"), (7, "a.csv", 8, 1, "lower", "1/1/2020"),
    ]
    quotes = spark.createDataFrame(cells, "quote_id long, sheet string, col_idx int, row_no int, series string, date_text string")
    studies = spark.createDataFrame([(1, "a.csv", "IDX"), (2, "none.csv", "???")], "study_id long, sheet string, benchmark string")
    members = spark.createDataFrame(
        [(1, 1, 1, "target", "S", "Es", 0.3), (2, 1, 2, "peer", "LOWER", "El", 0.3), (3, 2, 1, "target", "X", "Ex", 0.3),
         (4, 2, 1, "target", "X", "Ex", 0.3)], MEMBERS
    )
    return quotes, studies, members


def test_stock_returns_meet_the_market_return_of_their_date(spark):
    returns = [(1, 10, 0, name, week(n), 0.1 * n + shift, 7, name == "M") for n in (1, 2, 3) for name, shift in (("M", 0.0), ("A", 0.01), ("B", 0.02))]
    returns = spark.createDataFrame(
        returns, "study_id long, horizon int, weekday int, series string, obs_date date, ret double, span_days int, is_benchmark boolean"
    )
    verdicts = [(1, 10, 0, week(1), None, 0.1), (1, 10, 0, week(2), "stale", 0.2), (1, 10, 0, week(3), None, 0.3), (1, 5, 0, week(3), None, 0.3)]
    verdicts = spark.createDataFrame(verdicts, "study_id long, horizon int, weekday int, obs_date date, drop_reason string, mkt_ret double")
    kept = T.min_obs_samples(verdicts, DEFAULT_PARAMS.with_(min_obs=2))
    assert rows(kept) == [(1, 10, 0, 2, True), (1, 5, 0, 1, False)]
    found = rows(T.beta_pairs(returns, T.usable_dates(verdicts, kept)), "series", "obs_date", "ret", "mkt_ret")
    expected = [("A", week(1), 0.11, 0.1), ("A", week(3), 0.31, 0.3), ("B", week(1), 0.12, 0.1), ("B", week(3), 0.32, 0.3)]
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    assert [r[2:] for r in found] == [pytest.approx(r[2:]) for r in expected]


def test_panel_profile_and_wide_view(spark):
    panel = [(1, "M", week(0), 1.0, False), (1, "M", week(1), 1.5, False), (1, "A", week(1), 2.0, True), (2, "A", week(5), 3.0, False)]
    panel = spark.createDataFrame(panel, "study_id long, series string, obs_date date, price double, is_filled boolean")
    shorts = spark.createDataFrame([(1, "M", 60), (1, "A", 55), (2, "A", 70)], "study_id long, series string, n_rows long")
    assert rows(P.panel_profile(panel, shorts)) == [
        (1, "A", 55, 2, week(0), week(1), 1), (1, "M", 60, 2, week(0), week(1), 0), (2, "A", 70, 1, week(5), week(5), 0)
    ]
    wide = {(r.study_id, r.obs_date): (r.prices, r.n_filled) for r in P.panel_wide_view(panel).collect()}
    assert wide == {(1, week(0)): ({"M": 1.0}, 0), (1, week(1)): ({"M": 1.5, "A": 2.0}, 1), (2, week(5)): ({"A": 3.0}, 0)}


def test_stretches_of_carried_prices_are_clipped_to_the_panel(spark):
    days = [(1, n, week(n)) for n in range(1, 21)]
    calendar = spark.createDataFrame(days, "study_id long, idx long, obs_date date").selectExpr("*", "20L as n_cal")
    starts = spark.createDataFrame([(1, 4)], "study_id long, start_idx long")
    steps = [(1, "HALT", 1, 9), (1, "HALT", 9, 13), (1, "HALT", 13, 14), (1, "GONE", 15, 21)]
    steps = spark.createDataFrame(steps, "study_id long, series string, idx long, next_idx long").selectExpr("*", "20L as n_cal")
    found = P.stale_price_runs(steps, calendar.drop("n_cal"), starts)
    assert rows(found) == [(1, "GONE", week(16), week(20), 5, True), (1, "HALT", week(4), week(8), 5, False)]


def test_restated_and_unknown_companies(spark):
    lines = [
        (1, 1, 2, "Acme", "80%", "20%"), (2, 1, 4, " Acme\t", "70", "30"), (3, 1, 5, "Acme", "n.a.", "30"),
        (4, 1, 6, "Same", "50%", "50%"), (5, 1, 7, "Same", "50", "50"), (6, 1, 8, "Stranger", "50%", "50%"), (7, 1, 9, "Once", "1%", "99%"),
    ]
    lines = spark.createDataFrame(lines, "row_id long, study_id long, line_no int, company_text string, ev_text string, dv_text string")
    members = spark.createDataFrame([(1, "Acme"), (1, "Same"), (1, "Once")], "study_id long, company string")
    assert rows(K.capital_restatements(lines, members)) == [
        (1, "Acme", 2, 2, 4, True, True), (1, "Same", 2, 6, 7, False, True), (1, "Stranger", 1, 8, 8, False, False)
    ]


@pytest.fixture(scope="module")
def valued(spark):
    """Study 1 has two usable peers, study 2 a target without beta; both list the ticker P."""
    members = [
        (1, 1, 1, "target", "T", "Tee", 0.0), (2, 1, 2, "peer", "P", "Pee", 0.5), (3, 1, 3, "peer", "Q", "Cue", 0.0),
        (4, 1, 4, "peer", "R", "Are", 0.0), (5, 2, 1, "target", "P", "Pee", 0.5), (6, 1, 5, "peer", "Z", "Zed", 0.0),
        (7, 1, 6, "peer", "Y", "Why", 0.0), (8, 1, 7, "peer", "W", "Dub", 0.0),
    ]
    betas = [(1, "T", 1.0), (1, "P", 1.5), (1, "Q", 0.8), (1, "R", 2.0), (2, "P", None), (1, "W", None)]
    capital = [(1, "Tee", 0.25), (1, "Pee", 1.0), (1, "Cue", 0.0)]
    return (
        spark.createDataFrame(members, MEMBERS),
        spark.createDataFrame(betas, "study_id long, series string, weighted_beta double"),
        spark.createDataFrame(capital, "study_id long, company string, debt_to_equity double"),
    )


def test_use_of_tickers_and_sensitivity_to_leverage(valued):
    peers = C.study_peers(*valued)
    # Asset betas: P 1.5 / (1 + 0.5 * 1) = 1.0, Q 0.8.
    assert rows(peers, "series", "asset_beta", "relevered_beta") == [("P", 1.0, 1.25), ("Q", 0.8, 1.0)]
    usage = {r[0]: r[1:] for r in rows(C.peer_usage(valued[0], peers))}
    assert usage["P"] == (1, 1, 1, 1.25) and usage["R"] == (0, 1, 0, None) and usage["T"] == (1, 0, 0, None)
    grid = sorted(C.relever_sensitivity(*valued, peers).collect(), key=lambda r: r.target_de)
    assert [r.target_de for r in grid] == [n / 10 for n in range(16)]
    assert [r.mean_relevered_beta for r in grid] == pytest.approx([0.9 * (1 + n / 10) for n in range(16)])
    assert [r.target_de for r in grid if r.is_actual] == [0.2]  # 0.25 lies between two values; the lower counts
    sweep = C.blend_weight_sweep(C.target_betas(*valued[:2]), C.peer_stats(peers))
    assert {r.target_weight: r.beta for r in sweep.collect()} == pytest.approx({n / 20: n / 20 + (1 - n / 20) * 1.125 for n in range(21)})


def test_spread_of_a_ticker_over_studies(spark):
    betas = spark.createDataFrame([(1, "A", 1.0), (2, "A", 1.5), (3, "A", None), (1, "B", 2.0)], "study_id long, series string, weighted_beta double")
    assert rows(B.cross_study_ticker_betas(betas)) == [("A", 2, 1.0, 1.5, 1.25, 0.5)]
    deciles = spark.range(1, 1002).selectExpr("1L as study_id", "'S' as series", "cast(id as double) as weighted_beta")
    assert [r.beta for r in sorted(B.universe_beta_quantiles(deciles).collect())] == pytest.approx([100 * n for n in range(1, 10)], abs=2)
