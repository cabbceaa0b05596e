"""From weekday fits to horizon betas and the weighted beta used for valuation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaframe.functions.slots import week_number
from betaframe.operators.returns import beside_dates
from betaframe.params import DEFAULT_PARAMS, BetaParams


def horizon_betas(fits: DataFrame) -> DataFrame:
    """Plain mean of the weekday betas that exist, per study, stock and horizon.

    Returns ``study_id, series, horizon, beta, n_weekdays``.
    """
    return (
        fits.filter(F.col("beta").isNotNull())
        .groupBy("study_id", "series", "horizon")
        .agg(F.avg("beta").alias("beta"), F.count(F.lit(1)).alias("n_weekdays"))
    )


def beta_column(horizon: int) -> str:
    return f"beta_{horizon}y"


def company_betas(fits: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Horizon betas side by side and their weighted combination.

    The weighted beta needs every horizon; weights are not rescaled when one
    is missing. The sum runs from the shortest horizon to the longest, so
    the rounding matches the usual 0.5*3y + 0.25*5y + 0.25*10y form.

    Returns ``study_id, series, beta_<h>y`` for each horizon, ``weighted_beta``;
    one row per study and stock with at least one fit.
    """
    hb = horizon_betas(fits)
    cols = [F.max(F.when(F.col("horizon") == h, F.col("beta"))).alias(beta_column(h)) for h, _ in params.horizon_weights]
    wide = fits.select("study_id", "series").distinct().join(
        hb.groupBy("study_id", "series").agg(*cols), ["study_id", "series"], "left"
    )
    weighted = None
    for h, w in reversed(params.horizon_weights):
        term = F.lit(w) * F.col(beta_column(h))
        weighted = term if weighted is None else weighted + term
    return wide.withColumn("weighted_beta", weighted).select(
        "study_id", "series", *[beta_column(h) for h, _ in params.horizon_weights], "weighted_beta"
    )


def beta_horizon_drift(betas: DataFrame) -> DataFrame:
    """How each stock's beta moves from the long horizons to the 3-year one."""
    return betas.filter(F.col("beta_3y").isNotNull()).select(
        "study_id",
        "series",
        "beta_10y",
        "beta_5y",
        "beta_3y",
        (F.col("beta_3y") - F.col("beta_10y")).alias("drift_3y_10y"),
        (F.col("beta_3y") - F.col("beta_5y")).alias("drift_3y_5y"),
    )


def cross_study_ticker_betas(betas: DataFrame) -> DataFrame:
    """Spread of a ticker's weighted beta across the studies that analyse it."""
    return (
        betas.filter(F.col("weighted_beta").isNotNull())
        .groupBy("series")
        .agg(
            F.count(F.lit(1)).alias("n_studies"),
            F.min("weighted_beta").alias("min_beta"),
            F.max("weighted_beta").alias("max_beta"),
            F.avg("weighted_beta").alias("mean_beta"),
        )
        .filter(F.col("n_studies") >= 2)
        .withColumn("range", F.col("max_beta") - F.col("min_beta"))
    )


def universe_beta_quantiles(betas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of all weighted betas, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per partition, so no group
    is ever collected whole; with the default accuracy the rank error is
    well under 1% of the count.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    vals = betas.filter(F.col("weighted_beta").isNotNull()).agg(
        F.percentile_approx("weighted_beta", qs, accuracy).alias("betas"),
        F.count(F.lit(1)).alias("n_values"),
    )
    return vals.select(
        F.posexplode("betas").alias("i", "beta"), "n_values"
    ).select((F.col("i") + 1).cast("double").__truediv__(F.lit(10.0)).alias("q"), "beta", "n_values")


def window_moments(ret: np.ndarray, market: np.ndarray, weeks: int) -> tuple[np.ndarray, ...]:
    """Count and centered sums sxx, sxy and syy over the ``weeks`` entries up to each one, NaN entries left out.

    Each window is centered on its own means, so no digits are lost, and values that don't vary give exactly 0.
    """

    def windows(values: np.ndarray) -> np.ndarray:
        padded = np.concatenate([np.full(weeks - 1, np.nan), values])
        return np.lib.stride_tricks.sliding_window_view(padded, weeks)

    used = ~np.isnan(windows(market))
    n = used.sum(axis=1)

    def centered(values: np.ndarray) -> np.ndarray:
        rows = windows(values)
        rows = np.where(used, rows - np.where(used, rows, -np.inf).max(axis=1, keepdims=True), 0.0)
        return np.where(used, rows - (rows.sum(axis=1) / np.maximum(n, 1))[:, None], 0.0)

    with np.errstate(invalid="ignore"):
        x, y = centered(market), centered(ret)
    return n, (x * x).sum(axis=1), (x * y).sum(axis=1), (y * y).sum(axis=1)


def rolling_betas(returns: DataFrame, verdicts: DataFrame, weeks: int = 52, min_obs: int = 20) -> DataFrame:
    """Beta of every stock over the ``weeks`` weeks up to each week, Monday to Sunday.

    ``returns`` and ``verdicts`` hold one sample per weekday over the whole
    history. Each weekday with ``min_obs`` usable dates in the window gives a
    beta; the result is their plain mean. Weeks run from the study's first
    usable date to its last, weeks without a date included. One call holds one
    stock's returns in a study: at most one per week and weekday.

    Returns ``study_id, series, week_end, beta, r_squared, n_weekdays, observations``.
    """
    week, study = week_number("obs_date"), Window.partitionBy("study_id")
    sample = F.lit(0).alias("horizon")
    usable = verdicts.filter(F.col("drop_reason").isNull()).select(
        "study_id", sample, "weekday", "obs_date", "mkt_ret", F.min(week).over(study).alias("first"), F.max(week).over(study).alias("last")
    )
    stocks = returns.filter(~F.col("is_benchmark")).select("study_id", sample, "weekday", "series", "obs_date", "ret")
    held = F.collect_list(F.struct(week.alias("week"), "ret", "mkt_ret")).alias("held")
    histories = (
        beside_dates(stocks, usable, "mkt_ret", "first", "last")
        .groupBy("study_id", "weekday", "series")
        .agg(held, F.min("first").alias("first"), F.max("last").alias("last"))
        .select("study_id", "series", "held.week", "held.ret", "held.mkt_ret", "first", "last")
    )

    def roll(rows: pd.DataFrame) -> pd.DataFrame:
        first, size = rows["first"].iloc[0], rows["last"].iloc[0] - rows["first"].iloc[0] + 1
        betas, shares, dates = [], [], np.zeros(size, int)
        for at, own, market in zip(rows["week"], rows["ret"], rows["mkt_ret"]):
            ret, mkt = np.full((2, size), np.nan)
            ret[at - first], mkt[at - first] = own, market
            n, sxx, sxy, syy = window_moments(ret, mkt, weeks)
            fitted = (n >= min_obs) & (sxx > 0)
            betas.append(np.divide(sxy, sxx, out=np.full(size, np.nan), where=fitted))
            shares.append(np.divide(sxy * sxy, sxx * syy, out=np.full(size, np.nan), where=fitted & (sxx * syy > 0)))
            dates += np.where(fitted, n, 0)

        def mean(values: list) -> np.ndarray:
            count = (~np.isnan(values)).sum(axis=0)
            return np.divide(np.nansum(values, axis=0), count, out=np.full(size, np.nan), where=count > 0)

        found = pd.DataFrame({
            "study_id": rows["study_id"].iloc[0], "series": rows["series"].iloc[0], "week": first + np.arange(size),
            "beta": mean(betas), "r_squared": mean(shares), "n_weekdays": (~np.isnan(betas)).sum(axis=0), "observations": dates,
        })
        return found[found["n_weekdays"] > 0]

    schema = "study_id long, series string, week int, beta double, r_squared double, n_weekdays long, observations long"
    rolled = histories.groupBy("study_id", "series").applyInPandas(roll, schema)
    # Week 0 ends on Sunday, the 4th of January 1970.
    week_end = F.date_add(F.lit("1970-01-04").cast("date"), F.col("week") * 7).alias("week_end")
    r_squared = F.nanvl("r_squared", F.lit(None).cast("double")).alias("r_squared")
    return rolled.select("study_id", "series", week_end, "beta", r_squared, "n_weekdays", "observations")
