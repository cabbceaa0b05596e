"""Trailing horizon windows and weekly weekday samples of each study panel.

All of this runs on the distinct panel dates of each study (at most one row
per study and day), never on the series-by-date panel itself. Windows are
partitioned by study, horizon and weekday, so a partition holds at most one
sample of a few hundred dates however large the input grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaframe.params import DEFAULT_PARAMS, BetaParams

SAMPLE_KEYS = ["study_id", "horizon", "weekday"]


def panel_dates(coverage: DataFrame) -> DataFrame:
    """The kept dates of each study panel: ``study_id, obs_date``."""
    return coverage.filter("kept").select("study_id", "obs_date")


def _window_start(horizon: F.Column, end: F.Column) -> F.Column:
    # Calendar years back from the end; Feb 29 becomes Feb 28 when the target
    # year has none. A horizon of 0 keeps all history.
    return F.when(horizon > 0, F.add_months(end, horizon * F.lit(-12)))


def _with_horizons(dates: DataFrame, params: BetaParams) -> DataFrame:
    by_study = Window.partitionBy("study_id")
    return (
        dates.withColumn("end_date", F.max("obs_date").over(by_study))
        .withColumn("study_first", F.min("obs_date").over(by_study))
        .withColumn("horizon", F.explode(F.array(*[F.lit(h) for h in params.horizons])))
        .withColumn("start_date", _window_start(F.col("horizon"), F.col("end_date")))
    )


def window_dates(dates: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Panel dates inside each horizon's trailing window.

    Returns ``study_id, horizon, obs_date``.
    """
    return (
        _with_horizons(dates, params)
        .filter(F.col("start_date").isNull() | (F.col("obs_date") >= F.col("start_date")))
        .select("study_id", "horizon", "obs_date")
    )


def horizon_windows(dates: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Per study and horizon: window end and start, and the panel dates inside.

    ``short`` says the history is shorter than the horizon, which the study
    accepts silently.

    Returns ``study_id, horizon, end_date, start_date, first_date, n_dates, short``.
    """
    inside = F.col("start_date").isNull() | (F.col("obs_date") >= F.col("start_date"))
    return (
        _with_horizons(dates, params)
        .groupBy("study_id", "horizon", "end_date", "start_date", "study_first")
        .agg(
            F.min(F.when(inside, F.col("obs_date"))).alias("first_date"),
            F.count_if(inside).alias("n_dates"),
        )
        .withColumn("short", F.coalesce(F.col("study_first") > F.col("start_date"), F.lit(False)))
        .select("study_id", "horizon", "end_date", "start_date", "first_date", "n_dates", "short")
    )


def _cadence_pass(df: DataFrame, step_days: int) -> DataFrame:
    """Keep a sample's first date and each date exactly ``step_days`` after the one before it."""
    order = Window.partitionBy(*SAMPLE_KEYS).orderBy("obs_date")
    prev = F.lag("obs_date").over(order)
    return df.withColumn("_gap", F.datediff(F.col("obs_date"), prev)).filter(
        F.col("_gap").isNull() | (F.col("_gap") == step_days)
    ).drop("_gap")


def weekday_dates(windows: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Window dates on each weekday anchor: ``study_id, horizon, weekday, obs_date``."""
    return windows.withColumn("weekday", F.weekday("obs_date")).filter(
        F.col("weekday").isin(list(params.weekdays))
    ).select("study_id", "horizon", "weekday", "obs_date")


def _at_least(df: DataFrame, n: int) -> DataFrame:
    size = F.count(F.lit(1)).over(Window.partitionBy(*SAMPLE_KEYS))
    return df.withColumn("_n", size).filter(F.col("_n") >= n).drop("_n")


def _numbered(df: DataFrame) -> DataFrame:
    order = Window.partitionBy(*SAMPLE_KEYS).orderBy("obs_date")
    return df.withColumn("position", F.row_number().over(order)).withColumn("prev_date", F.lag("obs_date").over(order))


def cadence_stages(windows: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """The sample dates after each step of the strict cadence rule.

    Returns the dates of stages ``weekday`` (all window dates on the weekday),
    ``cadence_1`` (first pass, samples with at least 2 dates) and
    ``cadence_2`` (second pass; samples of fewer than 2 dates are skipped later).
    """
    wd = weekday_dates(windows, params)
    first = _cadence_pass(_at_least(wd, 2), params.step_days)
    second = _cadence_pass(first, params.step_days)
    return {"weekday": wd, "cadence_1": first, "cadence_2": second}


def weekday_samples(windows: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Weekly sample dates of each study, horizon and weekday.

    With ``params.strict`` the two-pass cadence rule applies: each pass keeps
    the first date and every date exactly 7 days after the one just before it
    in its input, so weeks 0,1,2,4,5,6,7 become 0,1,2,6,7. A sample with fewer
    than 2 dates is skipped, before and after the passes.

    Returns ``study_id, horizon, weekday, obs_date, position, prev_date``.
    """
    if params.strict:
        dates = _at_least(cadence_stages(windows, params)["cadence_2"], 2)
    else:
        dates = _at_least(weekday_dates(windows, params), 2)
    return _numbered(dates)


def loose_samples(windows: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Weekly sample dates without the cadence rule (samples of 2 dates or more)."""
    return weekday_samples(windows, params.with_(strict=False))
