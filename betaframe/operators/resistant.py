"""Betas that hold where the plain regression misleads: extreme weeks, and stocks that trade rarely."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaframe.operators.betas import company_betas
from betaframe.operators.regression import with_lines
from betaframe.operators.returns import DATE_KEYS, GROUP_KEYS, beside_dates
from betaframe.params import DEFAULT_PARAMS, BetaParams

# Residuals up to this many deviations count in full (95% efficiency for normal returns).
TUNING = 1.345
# Median absolute deviation of a normal distribution with deviation 1.
MEDIAN_DEVIATION = 0.6745


def beside_plain(fits: DataFrame, betas: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Weekday betas combined as usual, next to the plain weighted beta of every stock in ``betas``.

    Returns ``study_id, series``, a beta per horizon, ``weighted_beta, plain_beta``.
    """
    plain = betas.select("study_id", "series", F.col("weighted_beta").alias("plain_beta"))
    combined = company_betas(fits, params)
    return plain.join(combined, ["study_id", "series"], "left").select(*combined.columns, "plain_beta")


def huber_slope(ret: np.ndarray, market: np.ndarray, alpha: float, beta: float, scale: float) -> float:
    """Slope of the line that minimises Huber's loss at a fixed scale, from the starting line given.

    Repeats a regression in which each observation weighs less the farther it
    lies beyond ``TUNING`` scales, until the line settles.
    """
    for _ in range(1000):
        distance = np.abs(ret - alpha - beta * market) / scale
        weight = 1.0 / np.maximum(distance / TUNING, 1.0)
        total = weight.sum()
        x, y = market - weight @ market / total, ret - weight @ ret / total
        spread = weight @ (x * x)
        if spread <= 0:
            break
        before, beta = beta, weight @ (x * y) / spread
        alpha = weight @ (ret - beta * market) / total
        if abs(beta - before) <= 1e-14 * max(1.0, abs(beta)):
            break
    return float(beta)


def robust_fits(pairs: DataFrame, fits: DataFrame) -> DataFrame:
    """Weekday betas under Huber's loss, its scale taken from the median absolute residual of the plain fit.

    Where the scale is 0 the plain beta stays.

    Returns ``study_id, horizon, weekday, series, beta``.
    """

    @F.pandas_udf("double")
    def refit(ret: pd.Series, market: pd.Series, alpha: pd.Series, beta: pd.Series) -> pd.Series:
        found = []
        for y, x, start, slope in zip(ret, market, alpha, beta):
            if not np.isnan(slope):
                scale = float(np.median(np.abs(y - start - slope * x))) / MEDIAN_DEVIATION
                slope = huber_slope(y, x, start, slope, scale) if scale > 0 else slope
            found.append(slope)
        return pd.Series(found, dtype=float)

    beta = F.nanvl(refit("ret", "mkt_ret", "alpha", "beta"), F.lit(None).cast("double"))
    return with_lines(pairs, fits).select(*GROUP_KEYS, beta.alias("beta"))


def robust_betas(pairs: DataFrame, fits: DataFrame, betas: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Betas that a few extreme weeks cannot distort, next to the plain ones; see :func:`robust_fits`."""
    return beside_plain(robust_fits(pairs, fits), betas, params)


def market_neighbours(returns: DataFrame, reach: int = 2) -> DataFrame:
    """The benchmark's returns on the ``reach`` sample dates before and after each date, in date order.

    Returns the sample's keys, ``obs_date`` and ``around``, without the date's own return.
    """
    order = Window.partitionBy("study_id", "horizon", "weekday").orderBy("obs_date")
    market = returns.filter("is_benchmark").groupBy(*DATE_KEYS).agg(F.max("ret").alias("ret"))
    steps = [step for step in range(-reach, reach + 1) if step]
    around = F.array(*[F.lag("ret", -step).over(order) for step in steps])
    return market.select(*DATE_KEYS, around.alias("around"))


def delayed_fits(pairs: DataFrame, returns: DataFrame, reach: int = 2, min_obs: int = 20) -> DataFrame:
    """Weekday betas as the sum of slopes on the market's returns of nearby dates (Dimson, 1979).

    Variances and covariances are grouped aggregates that merge from partial
    states, so only one small matrix per regression reaches Python, where
    batches of them are solved at once. Dates lacking a neighbour are left
    out. A weekday with fewer than ``min_obs`` dates, or whose market returns
    depend on each other, has a null beta.

    Returns ``study_id, horizon, weekday, series, beta``.
    """
    size = 2 * reach + 1
    around = market_neighbours(returns, reach).filter(~F.exists("around", lambda r: r.isNull()))
    rows = beside_dates(pairs, around, "around").withColumn("x", F.concat(F.array("mkt_ret"), "around"))
    x = [F.col("x")[at] for at in range(size)]
    cells = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.covar_pop(x[i], x[j]) for i, j in cells]).alias("xx"),
        F.array(*[F.covar_pop(x[i], F.col("ret")) for i in range(size)]).alias("xy"),
    )

    @F.pandas_udf("double")
    def sum_of_slopes(xx: pd.Series, xy: pd.Series) -> pd.Series:
        if not len(xx):
            return pd.Series([], dtype=float)
        matrix = np.zeros((len(xx), size, size))
        for at, (i, j) in enumerate(cells):
            matrix[:, i, j] = matrix[:, j, i] = np.stack(xx.to_list())[:, at]
        scale = np.sqrt(np.maximum(np.einsum("nii->ni", matrix), 0.0))
        varies = (scale > 0).all(axis=1)
        scale = np.where(scale > 0, scale, 1.0)
        matrix = matrix / scale[:, :, None] / scale[:, None, :]
        unique = varies & (np.linalg.eigvalsh(matrix)[:, 0] > 1e-10)
        matrix[~unique] = np.eye(size)
        slopes = np.linalg.solve(matrix, (np.stack(xy.to_list()) / scale)[:, :, None])[:, :, 0] / scale
        return pd.Series(np.where(unique, slopes.sum(axis=1), np.nan))

    beta = F.when(F.col("n") >= min_obs, F.nanvl(sum_of_slopes("xx", "xy"), F.lit(None).cast("double")))
    return sums.select(*GROUP_KEYS, beta.alias("beta"))


def thin_trading_betas(
    pairs: DataFrame, returns: DataFrame, betas: DataFrame, params: BetaParams = DEFAULT_PARAMS, reach: int = 2
) -> DataFrame:
    """Betas of stocks that follow the market with a delay, next to the plain ones; see :func:`delayed_fits`."""
    return beside_plain(delayed_fits(pairs, returns, reach, params.min_obs), betas, params)
