"""The regression fixture and the Student-t p-values."""

import pytest

from betaframe.operators import regression as G
from tests.compare import assert_same_rows, close


@pytest.fixture(scope="module")
def moments(spark):
    rows = []
    for i in range(1, 21):
        x = (i - 10) / 100
        rows.append((0, 3, 4, "S", i, 0.002 + 1.5 * x + ((7 * i % 5) - 2) / 10, x))
    pairs = spark.createDataFrame(rows, "study_id bigint, horizon int, weekday int, series string, day int, ret double, mkt_ret double")
    return G.regression_moments(pairs)


def test_ols_divisor_n(moments):
    r = G.ols_fits(moments).collect()[0]
    assert r.observations == 20
    assert close(r.beta, 1.199248120301, abs_tol=1e-12)
    assert close(r.alpha, 0.003503759398, abs_tol=1e-12)
    assert close(r.r_squared, 0.195333239916, abs_tol=1e-12)
    assert close(r.beta_se, 0.544269505890, abs_tol=1e-12)
    assert close(r.t_statistic, 2.203408618932, abs_tol=1e-12)
    assert close(r.p_value, 0.040830224539, abs_tol=1e-12)


def test_ols_textbook(moments):
    r = G.ols_fits(moments, se_ddof=2).collect()[0]
    assert close(r.beta_se, 0.573710433196, abs_tol=1e-12)
    assert close(r.t_statistic, 2.090336955562, abs_tol=1e-12)
    assert close(r.p_value, 0.051046837976, abs_tol=1e-12)


def test_moments_path(moments):
    r = G.moment_fits(moments).collect()[0]
    assert close(r.beta, 1.199248120301, abs_tol=1e-12)
    assert r.beta_se is None
    assert close(r.t_statistic, 2.090336955562, abs_tol=1e-12)
    assert close(r.p_value, 0.051046837976, abs_tol=1e-12)


def test_threshold_p(moments):
    assert G.ols_fits(moments, p_mode="threshold").collect()[0].p_value == 0.0001


def test_student_t_table(spark):
    cases = [(1.0, 1, 0.5), (2.0, 2, 0.183503419072), (0.0, 18, 1.0), (2.0, 18, 0.060821465669),
             (2.0, 19, 0.060002036386), (3.0, 500, 0.002834491813)]
    df = spark.createDataFrame([(t, d) for t, d, _ in cases] + [(None, 5), (1.0, 0)], "t_statistic double, dof bigint")
    got = {(r.t_statistic, r.dof): r.p_value for r in G.student_t_p_values(df).collect()}
    for t, d, p in cases:
        assert close(got[(t, d)], p, abs_tol=1e-12)
    assert got[(None, 5)] is None and got[(1.0, 0)] is None


def test_constant_benchmark_gives_nulls(spark):
    pairs = spark.createDataFrame([(0, 3, 0, "S", float(i), 0.01) for i in range(25)],
                                  "study_id bigint, horizon int, weekday int, series string, ret double, mkt_ret double")
    r = G.ols_fits(G.regression_moments(pairs)).collect()[0]
    assert r.beta is None and r.beta_se is None and r.t_statistic is None and r.p_value is None


def test_perfect_fit(spark):
    pairs = spark.createDataFrame([(0, 3, 0, "S", 0.5 * (i / 100), i / 100) for i in range(25)],
                                  "study_id bigint, horizon int, weekday int, series string, ret double, mkt_ret double")
    ols = G.ols_fits(G.regression_moments(pairs)).collect()[0]
    assert close(ols.beta, 0.5, rel=1e-12)
    mom = G.moment_fits(G.regression_moments(pairs)).collect()[0]
    assert mom.t_statistic == 10.0
