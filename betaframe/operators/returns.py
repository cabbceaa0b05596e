"""Weekly returns of each study sample and the rules that remove whole dates.

A *sample* is one (study, horizon, weekday). Returns are taken between
consecutive sample dates. The date rules then remove a date for every series
of the sample at once, which is why they are computed as one per-date
aggregate and joined back, never as a chain of semi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaframe.functions.joins import deal_out
from betaframe.functions.slots import collect_slots, slot, slots, week_number
from betaframe.operators.sampling import SAMPLE_KEYS
from betaframe.params import DEFAULT_PARAMS, BetaParams

DATE_KEYS = SAMPLE_KEYS + ["obs_date"]
GROUP_KEYS = SAMPLE_KEYS + ["series"]


def weekday_histories(panel: DataFrame, rows: int | None = None) -> DataFrame:
    """The panel's prices on each weekday as one array per series, in which a price is found by its week.

    ``rows``, about how many the panel has, sets the number of tasks.

    Returns ``study_id, weekday, series, is_benchmark, h``.
    """
    prices = panel.select(
        "study_id", F.weekday("obs_date").alias("weekday"), "series", "is_benchmark", "price", week_number("obs_date").alias("week")
    )
    return (
        deal_out(prices, rows, "study_id", "weekday")
        .groupBy("study_id", "weekday", "series")
        .agg(F.max("is_benchmark").alias("is_benchmark"), collect_slots(F.col("week"), "price").alias("h"))
        .withColumn("h", slots(F.col("h"), "double"))
    )


def weekly_returns(panel: DataFrame, samples: DataFrame) -> DataFrame:
    """Simple returns of every panel series between consecutive sample dates.

    A series gets a return on a sample date when it has a panel price on both
    that date and the sample's previous date: ``ret = price / prev - 1``.
    ``span_days`` is the distance between the two dates. The dates of a sample
    share its weekday, so a price is found by its week. ``panel`` may also be
    given as its :func:`weekday_histories`, which take less room in a shuffle.

    Returns ``study_id, horizon, weekday, series, obs_date, ret, span_days, is_benchmark``.
    """
    # Everything up to the regressions stays within a study's weekday, so this is the only shuffle of prices.
    histories = panel.repartition("study_id", "weekday") if "h" in panel.columns else weekday_histories(panel)
    dates = samples.filter(F.col("position") > 1).select(*DATE_KEYS, "prev_date")
    price, before = slot(F.col("h"), week_number("obs_date")), slot(F.col("h"), week_number("prev_date"))
    return (
        histories.join(dates, ["study_id", "weekday"])
        .select(
            *SAMPLE_KEYS,
            "series",
            "obs_date",
            (price / before - F.lit(1.0)).alias("ret"),
            F.datediff("obs_date", "prev_date").alias("span_days"),
            "is_benchmark",
        )
        .filter(F.col("ret").isNotNull())
    )


def panel_series_counts(shorts: DataFrame, starts: DataFrame) -> DataFrame:
    """Series and stocks of each study panel: ``study_id, n_series, n_stocks``.

    Prices are carried forward without limit, so every kept series of a study
    with a panel has panel rows.
    """
    return (
        shorts.filter("kept")
        .join(starts.select("study_id"), "study_id", "left_semi")
        .groupBy("study_id")
        .agg(F.count(F.lit(1)).alias("n_series"), F.count_if(~F.col("is_benchmark")).alias("n_stocks"))
    )


def date_verdicts(returns: DataFrame, counts: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """For each sample return date, the first rule that removes it, if any.

    Rules, in order: 'incomplete' (a panel series has no return),
    'outlier' (any return, benchmark included, at or beyond the bounds),
    'flat_benchmark' (the benchmark barely moved), 'stale' (more than half the
    stocks barely moved).

    Returns ``study_id, horizon, weekday, obs_date, drop_reason, mkt_ret, span_days``.
    """
    eps = F.lit(params.zero_eps)
    per_date = returns.groupBy(*DATE_KEYS).agg(
        F.count(F.lit(1)).alias("n_ret"),
        F.bool_or((F.col("ret") <= F.lit(params.min_return)) | (F.col("ret") >= F.lit(params.max_return))).alias("any_outlier"),
        F.max(F.when(F.col("is_benchmark"), F.col("ret"))).alias("mkt_ret"),
        F.count_if(~F.col("is_benchmark") & (F.abs("ret") < eps)).alias("n_flat"),
        F.max("span_days").alias("span_days"),
    )
    reason = (
        F.when(F.col("n_ret") < F.col("n_series"), F.lit("incomplete"))
        .when(F.col("any_outlier"), F.lit("outlier"))
        .when(F.abs("mkt_ret") < eps, F.lit("flat_benchmark"))
        .when(F.col("n_flat") > F.lit(params.max_zero_share) * F.col("n_stocks"), F.lit("stale"))
    )
    return per_date.join(counts, "study_id").select(*DATE_KEYS, reason.alias("drop_reason"), "mkt_ret", "span_days")


def return_date_filters(verdicts: DataFrame) -> DataFrame:
    """``study_id, horizon, weekday, obs_date, drop_reason``."""
    return verdicts.select(*DATE_KEYS, "drop_reason")


def min_obs_samples(verdicts: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Samples with at least ``min_obs`` usable dates.

    Returns ``study_id, horizon, weekday, n_dates, kept``.
    """
    return (
        verdicts.groupBy(*SAMPLE_KEYS)
        .agg(F.count_if(F.col("drop_reason").isNull()).alias("n_dates"))
        .withColumn("kept", F.col("n_dates") >= F.lit(params.min_obs))
    )


def usable_dates(verdicts: DataFrame, samples_kept: DataFrame) -> DataFrame:
    """Dates entering the regressions, with the benchmark return of each."""
    return verdicts.filter(F.col("drop_reason").isNull()).join(
        samples_kept.filter("kept").select(*SAMPLE_KEYS), SAMPLE_KEYS, "left_semi"
    ).select(*DATE_KEYS, "mkt_ret")


def beside_dates(rows: DataFrame, dated: DataFrame, *columns: str) -> DataFrame:
    """``rows`` whose sample date is in ``dated``, with its ``columns``.

    ``dated`` has one row per sample date. These few are gathered per study
    and weekday, by which :func:`weekly_returns` leaves its rows dealt out, so
    those are not shuffled again.
    """
    held = F.struct(*columns)
    kind = dated.select(held.alias("held")).schema["held"].dataType.simpleString()
    samples = (
        dated.select(*SAMPLE_KEYS, held.alias("held"), week_number("obs_date").alias("week"))
        .repartition("study_id", "weekday")
        .groupBy("study_id", "weekday", "horizon")
        .agg(collect_slots(F.col("week"), "held").alias("h"))
        .groupBy("study_id", "weekday")
        .agg(F.map_from_entries(F.collect_list(F.struct("horizon", slots(F.col("h"), kind)))).alias("samples"))
    )
    found = slot(F.try_element_at("samples", F.col("horizon")), week_number("obs_date"))
    return (
        rows.join(samples, ["study_id", "weekday"])
        .select(*[rows[c] for c in rows.columns], found.alias("found"))
        .filter(F.col("found").isNotNull())
        .select(*rows.columns, *[F.col("found")[c].alias(c) for c in columns])
    )


def beta_pairs(returns: DataFrame, usable: DataFrame) -> DataFrame:
    """Each stock return paired with the benchmark return of the same sample date.

    Returns ``study_id, horizon, weekday, series, obs_date, ret, mkt_ret, span_days``.
    """
    stocks = returns.filter(~F.col("is_benchmark")).select(*GROUP_KEYS, "obs_date", "ret", "span_days")
    return beside_dates(stocks, usable, "mkt_ret").select(*GROUP_KEYS, "obs_date", "ret", "mkt_ret", "span_days")


def gathered(pairs: DataFrame) -> DataFrame:
    """The observations of each regression as one row, in date order.

    They are gathered where :func:`weekly_returns` leaves them, without a
    shuffle, and take less room in a later one. A group holds at most one
    observation per week.

    Returns ``study_id, horizon, weekday, series, dates, ret, mkt_ret``.
    """
    rows = F.sort_array(F.collect_list(F.struct("obs_date", "ret", "mkt_ret"))).alias("rows")
    return pairs.groupBy(*GROUP_KEYS).agg(rows).select(
        *GROUP_KEYS, F.col("rows.obs_date").alias("dates"), F.col("rows.ret").alias("ret"), F.col("rows.mkt_ret").alias("mkt_ret")
    )


def cadence_audit(returns: DataFrame, counts: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Gaps other than the cadence step between consecutive complete dates.

    A complete date is one on which every panel series has a return; the first
    complete date's own span is not audited.

    Returns ``study_id, horizon, weekday, n_dates, n_irregular``.
    """
    complete = (
        returns.groupBy(*DATE_KEYS)
        .agg(F.count(F.lit(1)).alias("n_ret"))
        .join(counts, "study_id")
        .filter(F.col("n_ret") >= F.col("n_series"))
    )
    order = Window.partitionBy(*SAMPLE_KEYS).orderBy("obs_date")
    gap = F.datediff(F.col("obs_date"), F.lag("obs_date").over(order))
    return (
        complete.withColumn("gap", gap)
        .groupBy(*SAMPLE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_dates"),
            F.count_if(F.col("gap").isNotNull() & (F.col("gap") != params.step_days)).alias("n_irregular"),
        )
    )


def return_span_profile(pairs: DataFrame, step_days: int = 7) -> DataFrame:
    """Regression dates whose returns span one cadence step or longer gaps.

    Returns ``study_id, horizon, weekday, n_dates, n_span_7, n_span_other, max_span_days``.
    """
    dates = pairs.groupBy(*DATE_KEYS).agg(F.max("span_days").alias("span_days"))
    return dates.groupBy(*SAMPLE_KEYS).agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("span_days") == step_days).alias("n_span_7"),
        F.count_if(F.col("span_days") != step_days).alias("n_span_other"),
        F.max("span_days").alias("max_span_days"),
    )
