"""The aligned daily panel of each study.

Each study's kept series are aligned on the study calendar, the union of
their observed dates, with every price carried forward without limit.

The panel is built without a cross join of series and dates. Every clean
price row knows its position ``idx`` in the study calendar and the position
of the series' next observation; it then stands for the calendar dates in
between, which it takes from the study's list of dates. The first is its own
date; on the others the price is carried. Rows are produced only where the
output has them, and prices are shuffled by study at most once.

Because prices are carried forward without limit, a series has a price on
every date from its first observation on. The number of stocks priced on a
date is therefore a running count of first observations, and the dates kept
by the benchmark and coverage rules form a suffix of the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betaframe.functions.slots import collect_slots, day_number, slot, slots
from betaframe.params import DEFAULT_PARAMS, BetaParams


def short_series(clean: DataFrame, params: BetaParams = DEFAULT_PARAMS, *more: Column) -> DataFrame:
    """Clean rows per study series, flagging series too short to use.

    Returns ``study_id, series, is_benchmark, n_rows, kept`` where ``kept``
    means at least ``min_rows`` rows. The benchmark is judged like any series.
    ``more`` are further aggregates of each series' rows.
    """
    return (
        clean.groupBy("study_id", "series")
        .agg(F.max("is_benchmark").alias("is_benchmark"), F.count(F.lit(1)).alias("n_rows"), *more)
        .withColumn("kept", F.col("n_rows") >= F.lit(params.min_rows))
    )


def kept_prices(clean: DataFrame, shorts: DataFrame) -> DataFrame:
    """Clean prices of the series that are long enough."""
    return clean.join(shorts.filter("kept").select("study_id", "series"), ["study_id", "series"], "left_semi")


def study_calendar(prices: DataFrame) -> DataFrame:
    """Union of the observed dates of each study, numbered from 1.

    Returns ``study_id, obs_date, idx, n_cal``. A study calendar holds at most
    one row per day, so one study never makes a large window partition.
    """
    by_study = Window.partitionBy("study_id")
    return (
        prices.select("study_id", "obs_date")
        .distinct()
        .withColumn("idx", F.row_number().over(by_study.orderBy("obs_date")))
        .withColumn("n_cal", F.count(F.lit(1)).over(by_study))
    )


def with_next_dates(prices: DataFrame) -> DataFrame:
    """Adds ``next_date``, the date of the series' next observation; NULL for its last."""
    by_series = Window.partitionBy("study_id", "series").orderBy("obs_date")
    return prices.withColumn("next_date", F.lead("obs_date").over(by_series))


def price_steps(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each observation with its calendar position and the next observation's.

    Prices that already carry ``next_date`` (:func:`with_next_dates`) are not
    put in order again.

    Returns ``study_id, series, obs_date, price, is_benchmark, n_cal, idx,
    next_idx``; for a series' last observation ``next_idx`` is one past the
    calendar's end.
    """
    if "next_date" not in prices.columns:
        prices = with_next_dates(prices)
    positions = (
        calendar.groupBy("study_id")
        .agg(F.max("n_cal").alias("n_cal"), collect_slots(day_number("obs_date"), "idx").alias("days"))
        .withColumn("days", slots(F.col("days"), "int"))
    )
    return (
        prices.select("study_id", "series", "obs_date", "price", "is_benchmark", "next_date")
        .join(positions, "study_id")
        .withColumn("idx", slot(F.col("days"), day_number("obs_date")))
        .withColumn("next_idx", F.coalesce(slot(F.col("days"), day_number("next_date")), F.col("n_cal") + 1))
        .drop("days", "next_date")
    )


def coverage_dates(prices: DataFrame, calendar: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Per study calendar date, stocks priced and whether the date is kept.

    ``n_stocks_priced`` counts non-benchmark series with a price, carried
    prices included; ``has_benchmark`` says the benchmark has one; ``kept``
    needs both the benchmark and ``min_stocks`` stocks. Of ``prices`` only each
    series' first one matters.

    Returns ``study_id, obs_date, idx, n_stocks_priced, has_benchmark, kept``.
    """
    firsts = prices.groupBy("study_id", "series").agg(
        F.min("obs_date").alias("obs_date"), F.max("is_benchmark").alias("is_benchmark")
    )
    starts = (
        firsts.groupBy("study_id", "obs_date")
        .agg(
            F.count_if(~F.col("is_benchmark")).alias("n_start"),
            F.max(F.col("is_benchmark").cast("int")).alias("bench_start"),
        )
    )
    running = Window.partitionBy("study_id").orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        calendar.join(starts, ["study_id", "obs_date"], "left")
        .withColumn("n_stocks_priced", F.sum(F.coalesce("n_start", F.lit(0))).over(running).cast("bigint"))
        .withColumn("has_benchmark", F.max(F.coalesce("bench_start", F.lit(0))).over(running) == 1)
        .withColumn("kept", F.col("has_benchmark") & (F.col("n_stocks_priced") >= F.lit(params.min_stocks)))
    )
    return out.select("study_id", "obs_date", "idx", "n_stocks_priced", "has_benchmark", "kept")


def panel_start(coverage: DataFrame) -> DataFrame:
    """First kept calendar position of each study with a panel: ``study_id, start_idx``."""
    return coverage.filter("kept").groupBy("study_id").agg(F.min("idx").alias("start_idx"))


def study_panel(steps: DataFrame, calendar: DataFrame, starts: DataFrame) -> DataFrame:
    """The aligned, carried-forward panel over each study's kept dates.

    Returns ``study_id, series, obs_date, price, is_filled, is_benchmark``:
    one row per study, series and kept date on which the series has a price.
    """
    dates = calendar.groupBy("study_id").agg(F.sort_array(F.collect_list("obs_date")).alias("dates"))
    spans = (
        steps.drop("obs_date").join(starts, "study_id")
        .withColumn("lo", F.greatest("idx", "start_idx"))
        .withColumn("hi", F.col("next_idx") - 1)
        .filter(F.col("hi") >= F.col("lo"))
    )
    covered = F.slice("dates", F.col("lo"), (F.col("hi") - F.col("lo") + 1).cast("int"))
    return spans.join(dates, "study_id").select(
        "study_id", "series", "price", "is_benchmark", (F.col("lo") - F.col("idx")).alias("after"), F.posexplode(covered).alias("at", "obs_date")
    ).select("study_id", "series", "obs_date", "price", (F.col("after") + F.col("at") > 0).alias("is_filled"), "is_benchmark")


def panel_profile(panel: DataFrame, shorts: DataFrame) -> DataFrame:
    """Per study series: clean rows, the panel's size and range, and filled rows.

    Returns ``study_id, series, n_observed, n_dates, first_date, last_date, n_filled``.
    """
    per_study = panel.groupBy("study_id").agg(
        F.count_distinct("obs_date").alias("n_dates"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    per_series = panel.groupBy("study_id", "series").agg(F.count_if("is_filled").alias("n_filled"))
    return (
        per_series.join(per_study, "study_id")
        .join(shorts.select("study_id", "series", F.col("n_rows").alias("n_observed")), ["study_id", "series"], "left")
        .select("study_id", "series", "n_observed", "n_dates", "first_date", "last_date", "n_filled")
    )


def stale_price_runs(steps: DataFrame, calendar: DataFrame, starts: DataFrame, min_dates: int = 5) -> DataFrame:
    """Stretches of panel dates on which a series only carries its price forward.

    Between two observations of a series every calendar date is filled, so a
    maximal filled run is the gap after one observation, clipped to the panel.
    Runs of at least ``min_dates`` dates are reported; ``to_end`` marks a run
    that reaches the last panel date, after which the series is never priced.

    Returns ``study_id, series, start_date, end_date, n_dates, to_end``.
    """
    runs = (
        steps.join(starts, "study_id")
        .withColumn("run_lo", F.greatest(F.col("idx") + 1, F.col("start_idx")))
        .withColumn("run_hi", F.col("next_idx") - 1)
        .withColumn("n_dates", (F.col("run_hi") - F.col("run_lo") + 1).cast("bigint"))
        .filter(F.col("n_dates") >= F.lit(min_dates))
        .withColumn("to_end", F.col("run_hi") == F.col("n_cal"))
    )
    dates = calendar.select("study_id", "idx", "obs_date")
    lo = dates.select("study_id", F.col("idx").alias("run_lo"), F.col("obs_date").alias("start_date"))
    hi = dates.select("study_id", F.col("idx").alias("run_hi"), F.col("obs_date").alias("end_date"))
    return (
        runs.join(lo, ["study_id", "run_lo"])
        .join(hi, ["study_id", "run_hi"])
        .select("study_id", "series", "start_date", "end_date", "n_dates", "to_end")
    )


def panel_wide_view(panel: DataFrame) -> DataFrame:
    """The panel in wide form: one row per study and date with a map of prices.

    A date holds at most one entry per universe series, so each group is
    bounded by the size of a study.

    Returns ``study_id, obs_date, prices, n_filled``.
    """
    return panel.groupBy("study_id", "obs_date").agg(
        F.map_from_entries(F.collect_list(F.struct("series", "price"))).alias("prices"),
        F.count_if("is_filled").alias("n_filled"),
    )
