"""Which recommended beta would have predicted a target's later beta best.

Every study is valued again as of the end of past years, from the prices dated
until then. All these runs are one plan: a run is keyed by its study and year,
so one pass of each operator serves every year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betaframe.functions.joins import broadcast_bounded, table_rows
from betaframe.plans.session import checkpoint_root
from betaframe.plans.study import BetaStudy
from betaframe.sources.tables import StudyTables

# Years after which a recommendation is held against the beta of the time since.
AHEAD = 3


def complete_years(study: BetaStudy) -> DataFrame:
    """``study_id, year``: year ends at which a study may have a complete run.

    A panel has dates only where some price is dated, so a year without prices
    in December has no complete run. A year is of use only together with the
    one ``AHEAD`` years before or after it.
    """
    years = (
        study.clean.filter(F.month("obs_date") == 12)
        .select("study_id", F.year("obs_date").alias("year"))
        .distinct()
    )
    others = years.select("study_id", F.explode(F.array(F.col("year") - AHEAD, F.col("year") + AHEAD)).alias("year"))
    return years.join(others.distinct(), ["study_id", "year"], "left_semi")


def year_end_runs(study: BetaStudy) -> BetaStudy:
    """One study plan of all year-end runs; its ``study_id`` is a struct of ``study_id`` and ``year``."""
    checkpoint_root(study.tables.studies.sparkSession)
    years = complete_years(study).checkpoint()
    run = F.struct("study_id", "year").alias("study_id")

    def per_year(df: DataFrame) -> DataFrame:
        return df.join(years, "study_id").select(run, *[c for c in df.columns if c != "study_id"])

    # A price enters the runs of its own and all later years. The copies are made where they are read, never written.
    dated = years.groupBy("study_id").agg(F.collect_set("year").alias("years"))
    dated = broadcast_bounded(dated, table_rows(study.tables.studies))
    later = F.explode(F.filter("years", lambda year: year >= F.year("obs_date"))).alias("year")
    columns = ["series", "obs_date", "price", "is_benchmark"]
    prices = study.clean.join(dated, "study_id").select("study_id", later, *columns, "next_date")
    next_date = F.when(F.year("next_date") <= F.col("year"), F.col("next_date")).alias("next_date")
    t = study.tables
    tables = StudyTables(t.quotes, per_year(t.studies), per_year(t.members), t.capital_rows)
    runs = BetaStudy(tables, study.params, study.materialize, capital=per_year(study.capital))
    runs.clean = prices.select(run, *columns, next_date)
    return runs


def blend_backtest(study: BetaStudy) -> DataFrame:
    """Each recommended beta of a past year end against the target's beta over the three years that followed.

    Both runs must have panel dates in December of their year. Prices dated
    after the later run change nothing.

    Returns ``study_id, year, approach, beta, realised_beta, error``.
    """
    runs = year_end_runs(study)
    last = runs.dates.groupBy("study_id").agg(F.max("obs_date").alias("last"))
    complete = last.filter((F.year("last") == F.col("study_id.year")) & (F.month("last") == 12)).select("study_id")
    later = runs.betas.join(complete, "study_id", "left_semi").select(
        F.col("study_id.study_id").alias("study_id"),
        (F.col("study_id.year") - AHEAD).alias("year"),
        F.col("series").alias("target_series"),
        F.col("beta_3y").alias("realised_beta"),
    )
    return (
        runs.blends.join(runs.targets.select("study_id", "target_series"), "study_id")
        .join(complete, "study_id", "left_semi")
        .select("study_id.study_id", "study_id.year", "target_series", "approach", "beta")
        .join(later, ["study_id", "year", "target_series"])
        .drop("target_series")
        .filter(F.col("beta").isNotNull() & F.col("realised_beta").isNotNull())
        .withColumn("error", F.col("beta") - F.col("realised_beta"))
    )
