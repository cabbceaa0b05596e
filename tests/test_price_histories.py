"""Splits, similar companies and movement of stocks across studies, on invented rows."""

import datetime as dt
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from betaframe.operators import comovement as M
from betaframe.sources.name_matches import capital_name_matches, similar_names
from betaframe.sources.splits import split_adjusted_prices

MONDAY = dt.date(2020, 1, 6)
PRICES = "series string, obs_date date, price double"


def daily(series, prices):
    return [(series, MONDAY + dt.timedelta(days=i), float(p)) for i, p in enumerate(prices)]


def test_splits_are_told_from_spikes_and_falls(spark):
    rows = (
        daily("SPLIT", [100, 102, 101, 50.5, 51, 52, 53, 10.6, 10.5, 10.4])  # two for one, then five for one
        + daily("REVERSE", [1, 1.01, 1.02, 10.1, 10, 10.2])
        + daily("SPIKE", [100, 100, 100, 50, 100, 100, 100])
        + daily("EARLY", [100, 100, 50, 50, 50, 50])
        + daily("INDEX", [100, 100, 100, 50, 50, 50])
    )
    benchmarks = spark.createDataFrame([("INDEX",), ("INDEX",)], "series string")
    found = {}
    for r in sorted(split_adjusted_prices(spark.createDataFrame(rows, PRICES), benchmarks).collect()):
        found.setdefault(r.series, []).append((r.split_factor, r.adjusted_price))
    factors, adjusted = zip(*found["SPLIT"])
    assert factors == (1, 1, 1, 2, 1, 1, 1, 5, 1, 1)
    assert adjusted == pytest.approx((10, 10.2, 10.1, 10.1, 10.2, 10.4, 10.6, 10.6, 10.5, 10.4))
    assert found["REVERSE"][3][0] == pytest.approx(0.1) and found["REVERSE"][0][1] == pytest.approx(10)
    for name in ("SPIKE", "EARLY", "INDEX"):
        assert all(factor == 1 for factor, _ in found[name])
        assert [price for _, price in found[name]] == [price for series, _, price in rows if series == name]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similarity_join_misses_no_pair(spark):
    rng = random.Random(8)
    names = {"".join(rng.choice("ab é中") for _ in range(rng.randint(1, 26))).strip() or "a" for _ in range(60)}
    others = set(names)
    for name in names:  # up to six random edits, so that pairs lie on both sides of the limit
        for _ in range(4):
            text = list(name)
            for _ in range(rng.randint(0, 6)):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a"])
            others.add("".join(text))
    left = spark.createDataFrame([(n,) for n in names], "name string")
    right = spark.createDataFrame([(n,) for n in others], "name string")
    for limit in (0.8, 0.7):
        found = {(r.name, r.match): r.similarity for r in similar_names(left, right, limit).collect()}
        similarity = {(a, b): 1 - distance(a, b) / max(len(a), len(b)) for a in names for b in others if b}
        expected = {pair: s for pair, s in similarity.items() if s >= limit}
        assert len(expected) > 100
        assert found == pytest.approx(expected)


def test_lines_without_member_find_the_company_meant(spark):
    members = [(1, "Żelazo Mining Inc"), (2, "Acme Steel Ltd"), (2, "ACME steel ltd"), (1, "Other Corp")]
    lines = [
        (10, 1, " \tżelazo  MINING inc"), (11, 1, "Zelazo Mining Inc"), (12, 1, "Acme Stel Ltd"),
        (13, 1, "Other Corp "), (14, 1, None), (15, 1, "  "), (16, 2, "Nothing alike"),
    ]
    found = capital_name_matches(
        spark.createDataFrame(lines, "row_id long, study_id long, company_text string"),
        spark.createDataFrame(members, "study_id long, company string"),
    )
    got = {(r.row_id, r.company): (round(r.similarity, 6), r.in_study) for r in found.collect()}
    near = round(1 - 1 / 14, 6)
    assert got == {
        (10, "Żelazo Mining Inc"): (1.0, True),
        (11, "Żelazo Mining Inc"): (round(1 - 1 / 17, 6), True),
        (12, "Acme Steel Ltd"): (near, False),
        (12, "ACME steel ltd"): (near, False),
    }


@pytest.fixture(scope="module")
def histories():
    """Weekly prices of 30 stocks with common movement, gaps, a copy and a constant stock."""
    rng = np.random.default_rng(6)
    common = rng.normal(0, 0.02, 80)
    prices = {}
    for i in range(30):
        returns = 0.05 * i * common + rng.normal(0, 0.01, 80)
        path = 100 * np.cumprod(1 + returns)
        path[rng.random(80) < 0.05] = np.nan
        prices[f"S{i:02d}"] = path
    prices["S30"] = prices["S07"] * 2  # moves exactly as S07
    prices["FLAT"] = np.full(80, 5.0)
    prices["YOUNG"] = np.concatenate([np.full(60, np.nan), prices["S20"][60:]])
    return prices


def test_candidates_equal_all_pairs(spark, histories):
    days = [MONDAY + dt.timedelta(days=7 * i) for i in range(80)]
    rows = [(name, day, float(p)) for name, path in histories.items() for day, p in zip(days, path) if p == p]
    rows += [("INDEX", day, 100.0 + i) for i, day in enumerate(days)]
    studies = spark.createDataFrame([(1, "INDEX"), (2, "INDEX"), (3, "INDEX")], "study_id long, benchmark string")
    members = spark.createDataFrame(
        [(1, 1, "target", "S25"), (1, 2, "peer", "S29"), (2, 1, "target", "S01"), (3, 1, "target", "NONE")],
        "study_id long, ordinal int, role string, series string",
    )
    returns = pd.DataFrame(histories).pct_change(fill_method=None)
    for block in (2048, 7):
        rules = M.ComovementRules(min_weeks=30, block_series=block)
        found = M.peer_candidates(spark.createDataFrame(rows, PRICES), studies, members, rules=rules)
        got = sorted(tuple(r) for r in found.collect())
        expected = []
        for study, target, peers in ((1, "S25", {"S29"}), (2, "S01", set())):
            others = []
            for name in sorted(returns):
                both = returns[[target, name]].dropna() if name != target else []
                if len(both) >= 30 and name != "FLAT":
                    others.append((-round(both[target].corr(both[name]), 10), name, len(both)))
            for position, (r, name, n) in enumerate(sorted(others)[:10], 1):
                expected.append((study, position, name, -r, n, name in peers))
        assert [r[:3] + r[4:] for r in got] == [r[:3] + r[4:] for r in expected]
        assert [r[3] for r in got] == pytest.approx([r[3] for r in expected], abs=1e-9)


def test_indices_are_ranked_by_how_much_they_explain(spark, histories):
    days = [MONDAY + dt.timedelta(days=7 * i) for i in range(80)]
    rows = [(name, day, float(p)) for name in ("S25", "S28", "S29", "FLAT") for day, p in zip(days, histories[name]) if p == p]
    tables = (
        spark.createDataFrame(rows, PRICES),
        spark.createDataFrame([(1, "S28")], "study_id long, benchmark string"),
        spark.createDataFrame([(1, "S25")], "study_id long, series string"),
        spark.createDataFrame([("S28",), ("S29",)], "series string"),
    )
    found = M.index_comparison(*tables, rules=M.ComovementRules(min_weeks=30)).collect()
    returns = pd.DataFrame(histories).pct_change(fill_method=None)
    expected = {}
    for index in ("S28", "S29"):
        both = returns[["S25", index]].dropna()
        slope = np.polyfit(both[index], both["S25"], 1)[0]
        expected[index] = (len(both), slope, both.corr().iloc[0, 1] ** 2)
    assert {(r.series, r.benchmark) for r in found} == {("S25", "S28"), ("S25", "S29")}
    for r in found:
        assert (r.n_weeks, r.beta, r.r_squared) == pytest.approx(expected[r.benchmark])
        assert r.is_used == (r.benchmark == "S28")
    assert [r.r_squared for r in sorted(found, key=lambda r: r.position)] == sorted((r.r_squared for r in found), reverse=True)


def test_comparing_two_blocks_takes_little_more_memory_than_their_returns():
    returns = np.random.default_rng(5).normal(0, 0.02, (1500, 160))
    tracemalloc.start()
    try:
        n_pairs = sum(len(n) for n, _ in M._correlations_by_row(returns, returns))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_pairs == 1500 * 1500
    # One table of all pairs alone takes 18 MB, and the correlation needs several.
    assert peak < 20 * returns.nbytes
