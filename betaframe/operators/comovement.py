"""How stocks of all studies move with each other and with the market indices.

These jobs leave the single study: they work on one price history per series
(:func:`betaframe.sources.quotes.consolidated_prices`) and on calendar weeks,
Monday to Sunday, so that any two series can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betaframe.functions.joins import broadcast_bounded
from betaframe.params import DEFAULT_PARAMS, BetaParams

# A known Monday; weeks are numbered from it.
FIRST_MONDAY = "1970-01-05"


@dataclass(frozen=True)
class ComovementRules:
    """``min_weeks`` is how many common weeks a pair needs: three years, the shortest horizon of a study.

    ``block_series`` series of each side meet in one task: at ten years of
    weeks their returns take about 10 MB a side.
    """

    min_weeks: int = 156
    candidates: int = 10
    block_series: int = 2048


def calendar_week_returns(prices: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Simple returns between the last prices of consecutive calendar weeks.

    A week without a price leaves out its own return and that of the week
    after. Returns at or beyond the bounds of ``params`` are left out.

    Returns ``series, week, ret``; ``week`` counts weeks from a fixed Monday.
    """
    week = F.floor(F.datediff("obs_date", F.lit(FIRST_MONDAY).cast("date")) / 7).cast("int")
    last = prices.groupBy("series", week.alias("week")).agg(F.max_by("price", "obs_date").alias("price"))
    order = Window.partitionBy("series").orderBy("week")
    before = F.when(F.lag("week").over(order) == F.col("week") - 1, F.lag("price").over(order))
    returns = last.select("series", "week", (F.col("price") / before - F.lit(1.0)).alias("ret"))
    return returns.filter((F.col("ret") > params.min_return) & (F.col("ret") < params.max_return))


def _correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common weeks and correlation of every row of ``left`` with every row of ``right``; missing returns are NaN.

    A pair with a side that is constant over the common weeks has a NaN correlation.
    """

    def parts(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known = ~np.isnan(returns)
        # Moving each series to a mean near zero keeps the sums of squares exact.
        mean = np.where(known, returns, 0.0).sum(axis=1) / np.maximum(known.sum(axis=1), 1)
        centred = np.where(known, returns - mean[:, None], 0.0)
        return known.astype(float), centred, centred * centred

    known_l, x, xx = parts(left)
    known_r, y, yy = parts(right)
    n = known_l @ known_r.T
    safe = np.maximum(n, 1)
    sum_x, sum_y = x @ known_r.T, known_l @ y.T
    raw_x, raw_y = xx @ known_r.T, known_l @ yy.T
    var_x, var_y = raw_x - sum_x**2 / safe, raw_y - sum_y**2 / safe
    varies = (var_x > 1e-12 * raw_x) & (var_y > 1e-12 * raw_y)
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (x @ y.T - sum_x * sum_y / safe) / np.sqrt(var_x * var_y)
    return n.astype(np.int64), np.where(varies, np.clip(found, -1.0, 1.0), np.nan)


def _correlations_by_row(left: np.ndarray, right: np.ndarray, at_once: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`_correlations` for one row of ``left`` after the other.

    Only ``at_once`` rows are compared at a time: the tables of all pairs of two
    blocks would take far more memory than the returns themselves.
    """
    for start in range(0, len(left), at_once):
        yield from zip(*_correlations(left[start : start + at_once], right))


def _matrix(rows: pd.DataFrame, first: int, weeks: int) -> tuple[np.ndarray, np.ndarray]:
    """Series names in code-point order and their returns as a matrix of series by weeks."""
    rows = rows.sort_values("series", kind="stable").reset_index(drop=True)
    matrix = np.full((len(rows), weeks), np.nan)
    at = np.repeat(np.arange(len(rows)), rows["weeks"].map(len))
    if len(at):
        matrix[at, np.concatenate(rows["weeks"].to_list()) - first] = np.concatenate(rows["rets"].to_list())
    return rows["series"].to_numpy(), matrix


def closest_series(returns: DataFrame, targets: DataFrame, rules: ComovementRules = ComovementRules()) -> DataFrame:
    """For each series of ``targets`` the other series whose returns correlate most with its own.

    Both sides are cut into blocks of ``block_series`` series by a hash of the
    name. Each pair of blocks is one task of a few matrix products; it returns
    only the best of its block for every target, and these are merged. So the
    work is spread evenly however many series there are, and no list of all
    pairs ever exists.

    ``returns`` comes from :func:`calendar_week_returns`; ``targets`` has a
    column ``series``. Equal correlations (to 12 digits) go by name.

    Returns ``target, series, correlation, n_weeks, position``.
    """
    histories = returns.groupBy("series").agg(F.sort_array(F.collect_list(F.struct("week", "ret"))).alias("h"))
    histories = histories.select("series", F.col("h.week").alias("weeks"), F.col("h.ret").alias("rets"))
    names = targets.select("series").distinct()
    blocks_left = 1 + names.count() // rules.block_series
    blocks_right = 1 + returns.select("series").distinct().count() // rules.block_series

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("series"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = histories.join(names, "series", "left_semi").withColumn("i", block(blocks_left)).withColumn("j", every(blocks_right))
    right = histories.toDF("series", "weeks", "rets").withColumn("j", block(blocks_right)).withColumn("i", every(blocks_left))

    def best(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(others):
            spans = [w for side in (own, others) for w in side["weeks"] if len(w)]
            first, last = min(w[0] for w in spans), max(w[-1] for w in spans)
            own_names, x = _matrix(own, first, last - first + 1)
            names, y = _matrix(others, first, last - first + 1)
            for name, (n, correlation) in zip(own_names, _correlations_by_row(x, y)):
                picks = np.flatnonzero((n >= rules.min_weeks) & ~np.isnan(correlation) & (names != name))
                # Names are in order, so a stable sort leaves ties to the first name.
                picks = picks[np.argsort(-np.round(correlation[picks], 12), kind="stable")][: rules.candidates]
                found += [(name, names[p], correlation[p], n[p]) for p in picks]
        return pd.DataFrame(found, columns=["target", "series", "correlation", "n_weeks"])

    schema = "target string, series string, correlation double, n_weeks long"
    pairs = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInPandas(best, schema)
    order = Window.partitionBy("target").orderBy(F.round("correlation", 12).desc(), "series")
    return pairs.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= rules.candidates)


def peer_candidates(
    prices: DataFrame,
    studies: DataFrame,
    members: DataFrame,
    params: BetaParams = DEFAULT_PARAMS,
    rules: ComovementRules = ComovementRules(),
) -> DataFrame:
    """Comparables suggested for each study's target: the stocks whose weekly returns move most like its own.

    ``prices`` are the consolidated prices of all studies; benchmarks of
    studies are no stocks. ``is_peer`` marks stocks the study lists already.

    Returns ``study_id, position, series, correlation, n_weeks, is_peer``.
    """
    stocks = prices.join(studies.select(F.col("benchmark").alias("series")), "series", "left_anti")
    target = members.filter(F.col("role") == "target").groupBy("study_id").agg(F.min_by("series", "ordinal").alias("target"))
    target = target.join(studies.select("study_id"), "study_id", "left_semi")
    found = closest_series(calendar_week_returns(stocks, params), target.select(F.col("target").alias("series")), rules)
    listed = members.filter(F.col("role") == "peer").select("study_id", "series", F.lit(True).alias("listed")).distinct()
    return (
        target.join(found, "target")
        .join(listed, ["study_id", "series"], "left")
        .select("study_id", "position", "series", "correlation", "n_weeks", F.coalesce("listed", F.lit(False)).alias("is_peer"))
    )


def index_comparison(
    prices: DataFrame,
    studies: DataFrame,
    members: DataFrame,
    benchmarks: DataFrame,
    params: BetaParams = DEFAULT_PARAMS,
    rules: ComovementRules = ComovementRules(),
) -> DataFrame:
    """Every stock regressed on every market index, the best explaining index first.

    The few indices are broadcast behind a check of their number, so the
    stocks' returns are grouped once and never shuffled to meet them.
    ``is_used`` marks an index on which a study listing the stock regresses it.

    Returns ``series, benchmark, n_weeks, beta, r_squared, position, is_used``.
    """
    indices = benchmarks.select("series").distinct()
    # An index has at most one return a week: 60 a year over 100 years bounds its rows.
    bound = indices.count() * 6000
    returns = calendar_week_returns(prices, params)
    market = returns.join(F.broadcast(indices), "series", "left_semi").select(
        F.col("series").alias("benchmark"), "week", F.col("ret").alias("mkt_ret")
    )
    stocks = returns.join(F.broadcast(indices), "series", "left_anti")
    y, x = F.col("ret"), F.col("mkt_ret")
    fits = (
        stocks.join(broadcast_bounded(market, bound), "week")
        .groupBy("series", "benchmark")
        .agg(
            F.count(F.lit(1)).alias("n_weeks"),
            F.regr_sxx(y, x).alias("sxx"),
            F.regr_sxy(y, x).alias("sxy"),
            F.regr_syy(y, x).alias("syy"),
            F.sum(y * y).alias("raw_y"),
            F.sum(x * x).alias("raw_x"),
        )
        .filter((F.col("n_weeks") >= rules.min_weeks) & (F.col("sxx") > 1e-12 * F.col("raw_x")) & (F.col("syy") > 1e-12 * F.col("raw_y")))
        .withColumn("r_squared", F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    )
    used = members.join(studies.select("study_id", "benchmark"), "study_id").select("series", "benchmark", F.lit(True).alias("used")).distinct()
    order = Window.partitionBy("series").orderBy(F.round("r_squared", 12).desc(), "benchmark")
    return fits.join(used, ["series", "benchmark"], "left").select(
        "series",
        "benchmark",
        "n_weeks",
        (F.col("sxy") / F.col("sxx")).alias("beta"),
        "r_squared",
        F.row_number().over(order).alias("position"),
        F.coalesce("used", F.lit(False)).alias("is_used"),
    )
