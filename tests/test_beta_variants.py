"""Breaks, drifting, robust, delayed and redrawn betas against plain versions on invented returns."""

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from betaframe.operators import dynamics as Y
from betaframe.operators import intervals as I
from betaframe.operators import regression as G
from betaframe.operators import resistant as V
from betaframe.operators.betas import company_betas, window_moments

MONDAY = dt.date(2015, 1, 5)
PAIRS = "study_id long, horizon int, weekday int, series string, obs_date date, ret double, mkt_ret double"


def weeks(n, first=MONDAY):
    return [first + dt.timedelta(days=7 * i) for i in range(n)]


@pytest.fixture(scope="module")
def market():
    return np.random.default_rng(3).normal(0.001, 0.02, 120)


@pytest.fixture(scope="module")
def stocks(market):
    """Returns by name: a copy of the market, a plain stock, one with two wild weeks, one whose beta steps from 0.5 to 2."""
    noise = np.random.default_rng(4).normal(0, 0.004, (3, len(market)))
    wild = 0.8 * market + noise[1]
    wild[[7, 60]] = (0.6, -0.4)
    return {
        "COPY": market,
        "PLAIN": 0.002 + 1.3 * market + noise[0],
        "WILD": wild,
        "STEP": np.where(np.arange(len(market)) < 70, 0.5, 2.0) * market + noise[2],
    }


@pytest.fixture(scope="module")
def pairs(spark, market, stocks):
    rows = [
        (1, horizon, 0, name, day, float(r), float(m))
        for horizon, length in ((10, 120), (5, 80), (3, 40))
        for name, ret in stocks.items()
        for day, r, m in list(zip(weeks(120), ret, market))[-length:]
    ]
    return spark.createDataFrame(rows, PAIRS).repartition(5).cache()


@pytest.fixture(scope="module")
def fits(pairs):
    return G.ols_fits(G.regression_moments(pairs)).cache()


def sse(x, y):
    line = np.polyfit(x, y, 1)
    return float(np.sum((y - np.polyval(line, x)) ** 2)), line[0]


def test_break_is_the_best_of_all_splits(pairs, market, stocks):
    found = {r.series: r for r in Y.beta_breaks(pairs).collect()}
    assert set(found) == {"PLAIN", "WILD", "STEP"}  # one line fits the copy exactly
    assert found["STEP"].break_date == weeks(120)[70]
    for name, row in found.items():
        y, n = stocks[name], len(market)
        splits = []
        for at in range(20, n - 19):
            (before, slope_before), (after, slope_after) = sse(market[:at], y[:at]), sse(market[at:], y[at:])
            splits.append((before + after, weeks(n)[at], slope_before, slope_after))
        best = min(splits)
        f = (sse(market, y)[0] - best[0]) / 2 / (best[0] / (n - 4))
        assert (row.observations, row.break_date) == (n, best[1])
        assert (row.beta_before, row.beta_after, row.f_statistic) == pytest.approx((best[2], best[3], f), rel=1e-8)


def test_break_of_two_exact_lines_has_no_statistic(spark, market):
    ret = np.where(np.arange(60) < 30, 1.0, 2.0) * market[:60]
    rows = [(1, 10, 0, "TWO", d, float(r), float(m)) for d, r, m in zip(weeks(60), ret, market)]
    rows += [(1, 10, 0, "SHORT", d, 0.1 * i % 0.3, float(m)) for i, (d, m) in enumerate(zip(weeks(39), market))]
    (row,) = Y.beta_breaks(spark.createDataFrame(rows, PAIRS)).collect()
    assert (row.series, row.break_date, row.f_statistic) == ("TWO", weeks(60)[30], None)


def test_filtered_beta_is_the_conditional_mean(pairs, fits, market, stocks):
    """The filter's state equals the mean of a joint normal distribution given the returns so far."""
    rows = sorted(Y.filtered_betas(pairs, fits).collect(), key=lambda r: (r.series, r.obs_date))
    assert len(rows) == 4 * 120
    copy = [r for r in rows if r.series == "COPY"]
    assert [r.beta for r in copy] == pytest.approx([1.0] * 120)
    found = [r for r in rows if r.series == "STEP"]
    (fit,) = [f for f in fits.collect() if f.series == "STEP" and f.horizon == 10]
    y = stocks["STEP"] - fit.alpha
    noise = np.mean((y - fit.beta * market) ** 2)
    for upto in (1, 2, 50, 120):
        steps = np.minimum.outer(np.arange(upto), np.arange(upto))
        prior = 1.0 + 0.001 * steps
        x = market[:upto]
        spread = prior * np.outer(x, x) + noise * np.eye(upto)
        weight = np.linalg.solve(spread, prior[-1] * x)
        mean = 1.0 + weight @ (y[:upto] - x)
        variance = prior[-1, -1] - weight @ (prior[-1] * x)
        assert (found[upto - 1].beta, found[upto - 1].beta_se) == pytest.approx((mean, np.sqrt(variance)), rel=1e-8)


def test_robust_slope_minimises_the_loss_and_ignores_wild_weeks(pairs, fits, market, stocks):
    found = {r.series: r.beta for r in V.robust_fits(pairs, fits).collect() if r.horizon == 10}
    plain = {r.series: r.beta for r in fits.collect() if r.horizon == 10}
    assert found["COPY"] == pytest.approx(1.0)
    assert abs(found["WILD"] - 0.8) < 0.05 < abs(plain["WILD"] - 0.8)
    for name in ("PLAIN", "WILD", "STEP"):
        x, y = market, stocks[name]
        slope, intercept = np.polyfit(x, y, 1)
        scale = np.median(np.abs(y - intercept - slope * x)) / 0.6745

        def least_loss(slope):
            """The loss of the best line of this slope; the loss is convex, so thirds can be dropped."""
            low, high = -1.0, 1.0
            for _ in range(120):
                thirds = [low + (high - low) * k / 3 for k in (1, 2)]
                u = np.abs(y - np.array(thirds)[:, None] - slope * x) / scale
                loss = np.where(u <= 1.345, u * u / 2, 1.345 * u - 1.345**2 / 2).sum(axis=1)
                low, high = (thirds[0], high) if loss[0] > loss[1] else (low, thirds[1])
            return loss.min()

        assert least_loss(found[name]) < min(least_loss(found[name] + 1e-4), least_loss(found[name] - 1e-4))


def test_delayed_stock_regains_its_beta(spark, market):
    late = np.concatenate([[0.0], market[:-1]])
    mixed = 0.4 * market + 0.6 * late + np.random.default_rng(5).normal(0, 0.003, 120)
    series = {"M": market, "LATE": late, "MIXED": mixed, "COPY": market}
    rows = [(1, 10, 0, name, d, float(r), name == "M") for name, ret in series.items() for d, r in zip(weeks(120), ret)]
    returns = spark.createDataFrame(rows, "study_id long, horizon int, weekday int, series string, obs_date date, ret double, is_benchmark boolean")
    used = [i for i in range(1, 120) if i not in (5, 6, 50)]  # dates removed from the regressions still count as neighbours
    rows = [(1, 10, 0, name, weeks(120)[i], float(series[name][i]), float(market[i])) for name in ("LATE", "MIXED", "COPY") for i in used]
    rows += [(1, 10, 1, "LATE", weeks(120)[i], float(late[i]), float(market[i])) for i in used]  # a weekday without market returns
    found = {r.series: r.beta for r in V.delayed_fits(spark.createDataFrame(rows, PAIRS), returns).collect()}
    kept = [i for i in used if 2 <= i < 118]
    matrix = np.column_stack([np.ones(len(kept)), *[market[[i + k for i in kept]] for k in (-2, -1, 0, 1, 2)]])
    expected = np.linalg.lstsq(matrix, mixed[kept], rcond=None)[0][1:].sum()
    assert found == pytest.approx({"LATE": 1.0, "COPY": 1.0, "MIXED": expected}, rel=1e-9)


def test_market_returns_that_depend_on_each_other_give_no_beta(spark):
    # A market that alternates between two returns: its neighbours repeat it.
    market = [0.01 if i % 2 else -0.02 for i in range(60)]
    rows = [(1, 10, 0, "M", d, m, True) for d, m in zip(weeks(60), market)]
    returns = spark.createDataFrame(rows, "study_id long, horizon int, weekday int, series string, obs_date date, ret double, is_benchmark boolean")
    pairs = spark.createDataFrame([(1, 10, 0, "S", d, m * m, m) for d, m in zip(weeks(60), market)], PAIRS)
    assert [r.beta for r in V.delayed_fits(pairs, returns).collect()] == [None]


@pytest.mark.parametrize("name", ["residuals", "robust", "filtered", "delayed"])
def test_observations_stay_where_they_lie(spark, pairs, fits, name):
    """Observations dealt out by study and weekday meet fits and market returns without another shuffle."""
    dealt = pairs.repartition("study_id", "weekday")
    fits = spark.createDataFrame(fits.collect(), fits.schema)  # without the plan of its own shuffles
    returns = pairs.select("study_id", "horizon", "weekday", "series", "obs_date", "ret", (F.col("series") == "COPY").alias("is_benchmark"))
    run = {
        "residuals": lambda: G.ols_residuals(dealt, fits),
        "robust": lambda: V.robust_fits(dealt, fits),
        "filtered": lambda: Y.filtered_betas(dealt, fits),
        "delayed": lambda: V.delayed_fits(dealt, returns.filter("is_benchmark")),
    }
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = run[name]()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]
    # The market's own few returns are put in order by sample first.
    assert shuffles and not [keys for keys in shuffles if "series" in keys or "obs_date" in keys and name != "delayed"]


def test_slopes_of_all_regressions_at_once(market, stocks):
    weights = np.random.default_rng(6).integers(0, 3, (4, 120)).astype(float)
    weeks_of = [np.arange(120), np.arange(40, 120)]
    ret = [stocks["PLAIN"], stocks["WILD"][40:]]
    found = I.weighted_slopes(weeks_of, ret, [market, market[40:]], weights)
    for row, draws in zip(found, weights):
        for slope, at, y in zip(row, weeks_of, ret):
            times = draws[at].astype(int)
            assert slope == pytest.approx(np.polyfit(np.repeat(market[at], times), np.repeat(y, times), 1)[0], rel=1e-9)


def test_window_moments_leave_out_missing_weeks_and_keep_exact_zeros(market, stocks):
    x, y = market[:60].copy(), stocks["PLAIN"][:60].copy()
    x[[3, 30]] = y[[3, 30]] = np.nan
    y[31:50] = 0.1
    n, sxx, sxy, syy = window_moments(y, x, 10)
    for end in range(60):
        own = [(a, b) for a, b in zip(x[max(0, end - 9) : end + 1], y[max(0, end - 9) : end + 1]) if not np.isnan(a)]
        a, b = np.array(own).T
        a, b = a - a.mean(), b - b.mean()
        assert (n[end], sxx[end], sxy[end], syy[end]) == pytest.approx((len(own), a @ a, a @ b, b @ b), rel=1e-9, abs=1e-16)
    assert syy[45] == 0


@pytest.fixture(scope="module")
def valuation(spark, pairs, fits):
    """A study of target STEP with peers PLAIN, WILD and COPY."""
    from betaframe.operators import comparables as C
    from betaframe.operators import report as R

    names = ["STEP", "PLAIN", "WILD", "COPY"]
    members = spark.createDataFrame(
        [(i, 1, i + 1, "peer" if i else "target", name, name.lower(), 0.3) for i, name in enumerate(names)],
        "member_id long, study_id long, ordinal int, role string, series string, company string, tax_rate double",
    )
    capital = spark.createDataFrame([(1, n.lower(), 0.2 * i) for i, n in enumerate(names)], "study_id long, company string, debt_to_equity double")
    betas = company_betas(fits)
    targets, peers = C.target_betas(members, betas), C.study_peers(members, betas, capital)
    report = R.results_report(targets, betas, peers, C.study_blends(targets, C.peer_stats(peers)))
    return pairs, report, members, betas, capital


def test_intervals_do_not_depend_on_partitions_and_hold_the_betas(valuation):
    pairs, *rest = valuation
    first = sorted(tuple(r) for r in I.beta_intervals(pairs, *rest).collect())
    again = sorted(tuple(r) for r in I.beta_intervals(pairs.repartition(3, "obs_date"), *rest).collect())
    assert len(first) == 9
    assert [r[:3] for r in first] == [r[:3] for r in again]
    assert np.array([r[3:] for r in first]) == pytest.approx(np.array([r[3:] for r in again]), rel=1e-9)
    for _, _, name, beta, lower, upper in first:
        if name == "COPY":
            assert (lower, upper) == pytest.approx((1.0, 1.0))
        else:
            assert lower < beta < upper
        if name == "PLAIN":
            assert lower < 1.3 < upper and upper - lower < 0.3


def test_blend_of_a_replicate_equals_the_report_on_its_weeks(spark, valuation):
    """One replicate's rows, repeated as often as drawn and run through the plain operators, give its blend."""
    from betaframe.operators import comparables as C

    pairs, report, members, _, capital = valuation
    rules = I.IntervalRules(replicates=1)
    drawn = I.week_draws(1, 120, rules)[0]
    assert drawn.sum() == 120
    rows = [tuple(r) for r in pairs.collect() for _ in range(int(drawn[(r.obs_date - MONDAY).days // 7]))]
    betas = company_betas(G.ols_fits(G.regression_moments(spark.createDataFrame(rows, PAIRS))))
    targets, peers = C.target_betas(members, betas), C.study_peers(members, betas, capital)
    expected = {r.approach.upper(): r.beta for r in C.study_blends(targets, C.peer_stats(peers)).collect()}
    found = I.beta_intervals(pairs, report, members, valuation[3], capital, rules=rules).filter("row_type = 'Recommendation'")
    assert {r.name: r.lower for r in found.collect()} == pytest.approx(expected, rel=1e-9)
