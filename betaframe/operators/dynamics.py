"""When and how a stock's market sensitivity changes: the strongest break, and the level week by week."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betaframe.operators.regression import with_lines

# A sum of squared residuals below this share of the total counts as an exact fit.
EXACT = 1e-12


def _only_horizon(pairs: DataFrame, horizon: int) -> DataFrame:
    return pairs.filter(F.col("horizon") == horizon).select("study_id", "weekday", "series", "obs_date", "ret", "mkt_ret")


def beta_breaks(pairs: DataFrame, horizon: int = 10, min_obs: int = 20) -> DataFrame:
    """The date that splits each regression best into two lines, and how much better they fit.

    Every date with ``min_obs`` observations on both sides is tried. Running
    moments from either end give both lines of all dates in two passes over a
    group, which holds one return per week of the horizon. ``f_statistic`` is
    that of Chow's test, null if the two lines fit exactly. Of equally good
    dates the earliest counts. Groups that one line fits exactly, or without a
    possible break, have no row.

    Returns ``study_id, weekday, series, observations, break_date, beta_before,
    beta_after, f_statistic``.
    """
    keys = ["study_id", "weekday", "series"]
    y, x = F.col("ret"), F.col("mkt_ret")
    up_to = Window.partitionBy(*keys).orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.partitionBy(*keys).orderBy(F.desc("obs_date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)

    def moments(window) -> Column:
        return F.struct(
            F.count(y).over(window).alias("n"),
            F.regr_sxx(y, x).over(window).alias("sxx"),
            F.regr_sxy(y, x).over(window).alias("sxy"),
            F.regr_syy(y, x).over(window).alias("syy"),
        )

    def sse(part: str) -> Column:
        left = F.col(f"{part}.syy") - F.when(F.col(f"{part}.sxx") > 0, F.col(f"{part}.sxy") ** 2 / F.col(f"{part}.sxx")).otherwise(0.0)
        return F.when(left > EXACT * F.col("all.syy"), left).otherwise(0.0)

    splits = _only_horizon(pairs, horizon).select(
        *keys, "obs_date", moments(whole).alias("all"), moments(up_to).alias("before"), moments(onward).alias("after")
    )
    possible = F.lit(True)
    for part in ("before", "after"):
        possible = possible & (F.col(f"{part}.n") >= min_obs) & (F.col(f"{part}.sxx") > 0)
    splits = splits.filter(possible).withColumn("sse_all", sse("all")).filter(F.col("sse_all") > 0)
    splits = splits.withColumn("sse_split", sse("before") + sse("after"))
    best = splits.groupBy(*keys).agg(F.min_by(F.struct("*"), F.struct("sse_split", "obs_date")).alias("b")).select("b.*")
    n = F.col("all.n")
    f_statistic = ((F.col("sse_all") - F.col("sse_split")) / 2) / (F.col("sse_split") / (n - 4))
    return best.select(
        *keys,
        n.alias("observations"),
        F.col("obs_date").alias("break_date"),
        (F.col("before.sxy") / F.col("before.sxx")).alias("beta_before"),
        (F.col("after.sxy") / F.col("after.sxx")).alias("beta_after"),
        F.when(F.col("sse_split") > 0, f_statistic).alias("f_statistic"),
    )


def follow_beta(ret: np.ndarray, market: np.ndarray, noise: float, step: float, mean: float = 1.0, variance: float = 1.0):
    """Mean and variance of a drifting slope after each observation (a Kalman filter with one state).

    ``ret = slope * market + noise``; ``mean`` and ``variance`` describe the
    first slope before anything is seen, ``step`` is the variance it gains
    from one observation to the next.
    """
    means, variances = np.empty(len(ret)), np.empty(len(ret))
    for at in range(len(ret)):
        if at:
            variance += step
        spread = market[at] * market[at] * variance + noise
        if spread > 0:
            gain = variance * market[at] / spread
            mean += gain * (ret[at] - market[at] * mean)
            # Equal to (1 - gain * market) * variance, without the loss of digits near zero.
            variance *= noise / spread
        means[at], variances[at] = mean, variance
    return means, variances


def filtered_betas(pairs: DataFrame, fits: DataFrame, horizon: int = 10, step_variance: float = 0.001) -> DataFrame:
    """Each stock's beta as known after every weekly return, with its standard error.

    The intercept and the noise are those of the group's least-squares fit;
    the beta starts near 1 and drifts by ``step_variance`` an observation. The
    state passes through one group's returns in date order, at most one per
    week of the horizon. Groups without a beta have no rows.

    Returns ``study_id, weekday, series, obs_date, beta, beta_se``.
    """

    @F.pandas_udf("beta array<double>, beta_se array<double>")
    def follow(ret: pd.Series, market: pd.Series, alpha: pd.Series, slope: pd.Series) -> pd.DataFrame:
        betas, errors = [], []
        for y, x, start, line in zip(ret, market, alpha, slope):
            y = y - start
            beta, variance = follow_beta(y, x, float(np.mean((y - line * x) ** 2)), step_variance)
            error = np.sqrt(variance)
            betas.append(beta)
            errors.append(np.where(error < 1e-6, 0.0, error))
        return pd.DataFrame({"beta": betas, "beta_se": errors})

    lined = with_lines(pairs.filter(F.col("horizon") == horizon), fits).filter(F.col("beta").isNotNull())
    followed = lined.select("study_id", "weekday", "series", "dates", follow("ret", "mkt_ret", "alpha", "beta").alias("f"))
    at_dates = F.inline(F.arrays_zip("dates", "f.beta", "f.beta_se"))
    return followed.select("study_id", "weekday", "series", at_dates.alias("obs_date", "beta", "beta_se"))
