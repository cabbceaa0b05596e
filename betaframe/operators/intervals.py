"""Intervals of all reported betas from redrawn histories (a moving-block bootstrap).

A replicate draws blocks of consecutive weeks with replacement. All stocks,
horizons and weekdays of a study share the draw, so what moves together in the
market stays together, and the whole valuation is repeated on it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betaframe.functions.joins import broadcast_bounded
from betaframe.functions.slots import week_number
from betaframe.operators.comparables import relever_ratio
from betaframe.operators.returns import gathered
from betaframe.params import DEFAULT_PARAMS, BetaParams


@dataclass(frozen=True)
class IntervalRules:
    """With 1,000 replicates the bounds lie within some 2% of the interval's width of their limits."""

    replicates: int = 1000
    block_weeks: int = 4
    level: float = 0.95
    seed: int = 20


@lru_cache(maxsize=1)
def week_draws(study_id: int, weeks: int, rules: IntervalRules) -> np.ndarray:
    """How often each replicate draws each week of a study: (replicates, weeks).

    Depends on the study and the rules alone, never on how rows are spread.
    The stocks of a study follow each other in a task, so the last draws are kept.
    """
    rng = np.random.default_rng([rules.seed, study_id & (1 << 64) - 1])
    starts = rng.integers(0, weeks, (rules.replicates, -(-weeks // rules.block_weeks)))
    drawn = (starts[:, :, None] + np.arange(rules.block_weeks)) % weeks
    drawn = drawn.reshape(rules.replicates, -1) + np.arange(rules.replicates)[:, None] * weeks
    return np.bincount(drawn.ravel(), minlength=rules.replicates * weeks).reshape(rules.replicates, weeks).astype(float)


def weighted_slopes(weeks: list, ret: list, market: list, weights: np.ndarray) -> np.ndarray:
    """The least-squares slope of each regression under each row of ``weights``, which has a column per week.

    A regression is given by the weeks of its observations and their returns.
    The sums of all regressions under all rows are one matrix product. NaN
    where the market does not vary.

    Returns (rows of ``weights``, regressions).
    """
    terms = np.zeros((5, weights.shape[1], len(weeks)))
    for k, (at, y, x) in enumerate(zip(weeks, ret, market)):
        x, y = x - x.mean(), y - y.mean()
        for term, values in zip(terms, (np.ones(len(x)), x, y, x * x, x * y)):
            np.add.at(term[:, k], at, values)
    total, sum_x, sum_y, xx, xy = (weights @ term for term in terms)
    safe = np.maximum(total, 1.0)
    spread = xx - sum_x * sum_x / safe
    varies = spread > 1e-12 * xx
    return np.where(varies, (xy - sum_x * sum_y / safe) / np.where(varies, spread, 1.0), np.nan)


def replicated_betas(pairs: DataFrame, params: BetaParams = DEFAULT_PARAMS, rules: IntervalRules = IntervalRules()) -> DataFrame:
    """The weighted beta of every stock in each replicate, NaN where a horizon has none.

    One call holds one stock's returns in a study: at most one per week,
    weekday and horizon. A replicate is a row of weights, so all replicates of
    all its regressions are a few matrix products.

    Returns ``study_id, series, draws``.
    """
    week = week_number("obs_date")
    span = pairs.groupBy("study_id").agg(F.min(week).alias("first_week"), (F.max(week) - F.min(week) + 1).alias("weeks")).checkpoint()
    rows = (
        gathered(pairs)
        .select("study_id", "series", "horizon", "ret", "mkt_ret", F.transform("dates", week_number).alias("week"))
        .join(broadcast_bounded(span, span.count()), "study_id")
    )

    def replicate(rows: pd.DataFrame) -> pd.DataFrame:
        study_id = int(rows["study_id"].iloc[0])
        draws = week_draws(study_id, int(rows["weeks"].iloc[0]), rules)
        at = [weeks - first for weeks, first in zip(rows["week"], rows["first_week"])]
        slopes = weighted_slopes(at, list(rows["ret"]), list(rows["mkt_ret"]), draws)
        weighted = np.zeros(rules.replicates)
        for horizon, share in params.horizon_weights:
            own = slopes[:, (rows["horizon"] == horizon).to_numpy()]
            count = (~np.isnan(own)).sum(axis=1)
            weighted += share * np.where(count > 0, np.nansum(own, axis=1) / np.maximum(count, 1), np.nan)
        return pd.DataFrame({"study_id": [study_id], "series": [rows["series"].iloc[0]], "draws": [weighted]})

    return rows.groupBy("study_id", "series").applyInPandas(replicate, "study_id long, series string, draws array<double>")


def beta_intervals(
    pairs: DataFrame,
    report: DataFrame,
    members: DataFrame,
    betas: DataFrame,
    capital: DataFrame,
    params: BetaParams = DEFAULT_PARAMS,
    rules: IntervalRules = IntervalRules(),
) -> DataFrame:
    """The interval of every beta in the studies' reports.

    In each replicate the peers are relevered and blended with the target as
    in the report; the capital structure stays. Replicates without a value are
    left out. A study's few companies, with one number per replicate each,
    meet in one call.

    Returns ``study_id, row_type, name, weighted_beta, lower, upper``.
    """
    draws = replicated_betas(pairs, params, rules)
    ratios = relever_ratio(members, betas, capital)
    wanted = report.filter(F.col("weighted_beta").isNotNull()).select("study_id", "row_type", "name", "ordinal", "weighted_beta")
    rows = (
        wanted.join(draws.withColumnRenamed("series", "name"), ["study_id", "name"], "left")
        .join(ratios.withColumnRenamed("series", "name"), ["study_id", "name", "ordinal"], "left")
    )
    weights = {name.upper(): share for name, share in params.blend_weights}
    tails = [(1 - rules.level) / 2, (1 + rules.level) / 2]

    def summarise(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows["row_type"] == "Target"]["draws"]
        peers = rows[rows["row_type"] == "Comparator"]
        target = np.asarray(own.iloc[0], float) if len(own) and own.iloc[0] is not None else np.full(rules.replicates, np.nan)
        total, count = np.zeros(rules.replicates), np.zeros(rules.replicates)
        for drawn, ratio in zip(peers["draws"], peers["ratio"]):
            relevered = np.asarray(drawn, float) * ratio
            total += np.nan_to_num(relevered)
            count += ~np.isnan(relevered)
        industry = np.where(count > 0, total / np.maximum(count, 1), np.nan)
        bounds = []
        for kind, name, drawn in zip(rows["row_type"], rows["name"], rows["draws"]):
            if kind == "Recommendation":
                share = weights[name]
                drawn = target if share == 1.0 else share * target + (1 - share) * industry
            values = np.asarray(drawn, float)
            values = values[~np.isnan(values)]
            bounds.append(np.quantile(values, tails) if len(values) else (None, None))
        found = rows[["study_id", "row_type", "name", "weighted_beta"]].copy()
        return found.assign(lower=[b[0] for b in bounds], upper=[b[1] for b in bounds])

    schema = "study_id long, row_type string, name string, weighted_beta double, lower double, upper double"
    return rows.groupBy("study_id").applyInPandas(summarise, schema)
