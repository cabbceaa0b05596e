"""Bounded broadcasts and per-study partitioned writes."""

import glob
import tempfile

from pyspark.sql import functions as F

from betaframe.functions.joins import broadcast_bounded, deal_out
from betaframe.sources.tables import write_by_study


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        big = spark.range(1000).withColumn("study_id", F.col("id") % 3)
        small = spark.range(3).withColumnRenamed("id", "study_id").withColumn("start", F.lit(1))
        within = big.join(broadcast_bounded(small, bound_rows=3, max_rows=10), "study_id")
        beyond = big.join(broadcast_bounded(small, bound_rows=11, max_rows=10), "study_id")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert within.count() == beyond.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_tasks_follow_the_number_of_rows(spark):
    rows = spark.range(1000).withColumn("study_id", F.col("id") % 50)
    assert deal_out(rows, 1000, "study_id", rows_per_task=40).rdd.getNumPartitions() == 25
    assert "REPARTITION_BY_COL" in _plan(deal_out(rows, 1000, "study_id"))


def test_large_study_is_split_and_files_stay_few(spark):
    # One study holds 90% of the rows over 20 series; two small studies hold the rest.
    hot = spark.range(9000).select(F.lit(1).alias("study_id"), (F.col("id") % 20).cast("string").alias("series"), F.col("id").alias("v"))
    cold = spark.range(1000).select((2 + F.col("id") % 2).alias("study_id"), F.lit("s").alias("series"), F.col("id").alias("v"))
    df = hot.unionByName(cold)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    # Small data would be coalesced into one task; keep the 8 range partitions large data gets.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_by_study(df, out, ("series", "v"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    back = spark.read.parquet(out)
    assert back.count() == 10000
    assert back.exceptAll(df.select(*back.columns)).count() == 0
    assert len(glob.glob(f"{out}/study_id=1/*.parquet")) > 1
    # Each task holds a contiguous run of studies, so files <= tasks + studies - 1.
    n_files = len(glob.glob(f"{out}/study_id=*/*.parquet"))
    assert n_files <= 8 + 3 - 1


def test_quote_cells_meet_broadcast_headers(spark, data_root):
    import os

    from betaframe.sources import quotes as Q
    from betaframe.sources.tables import StudyTables

    t = StudyTables.read(spark, os.path.join(data_root, "sf0.001"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(Q.in_force_cells(t.quotes, t.studies, t.members))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    cell_joins = [ln for ln in plan.splitlines() if "BroadcastHashJoin [sheet#" in ln and "col_idx#" in ln]
    assert cell_joins and all("BuildRight" in ln for ln in cell_joins)
    assert "Exchange hashpartitioning(sheet#" not in plan.split("BroadcastExchange")[0]


def test_price_steps_meet_broadcast_panel_starts(spark, data_root):
    import os

    from betaframe.operators import panel as P
    from betaframe.plans.study import BetaStudy
    from betaframe.sources.tables import StudyTables

    s = BetaStudy(StudyTables.read(spark, os.path.join(data_root, "sf0.001")), materialize=False)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(P.study_panel(s.steps, s.calendar, s.starts))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The join that cuts each price step at its study's start, keyed on study_id alone.
    cuts = [ln for ln in plan.splitlines() if "Join [study_id#" in ln and "next_idx#" in ln]
    assert cuts and all("BroadcastHashJoin" in ln and "BuildRight" in ln for ln in cuts)


def _unassisted_plan(spark, make):
    """The plan of ``make()`` where Spark neither broadcasts by itself nor replans."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _plan(make())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_prices_are_shuffled_once_on_the_way_to_the_regressions(spark):
    from betaframe.operators import regression as G
    from betaframe.operators import returns as T

    panel = spark.createDataFrame([], "study_id long, series string, obs_date date, price double, is_filled boolean, is_benchmark boolean")
    samples = spark.createDataFrame([], "study_id long, horizon int, weekday int, obs_date date, position int, prev_date date")
    usable = spark.createDataFrame([], "study_id long, horizon int, weekday int, obs_date date, mkt_ret double")
    plan = _unassisted_plan(spark, lambda: G.regression_moments(T.beta_pairs(T.weekly_returns(panel, samples), usable)))
    # One each for prices, sample dates and benchmark returns.
    assert plan.count("Exchange hashpartitioning(") == 3


def test_rejected_cells_meet_broadcast_repeated_dates(spark):
    from betaframe.sources import quotes as Q

    cells = spark.createDataFrame(
        [(1, 1, "A", 1, "5/1/2015", "10"), (2, 1, "A", 2, "5/1/2015", "11"), (3, 1, "A", 3, "6/1/2015", "12"), (4, 1, "A", 4, "no date", "13")],
        "quote_id long, study_id long, series string, row_no int, date_text string, price_text string",
    ).withColumn("is_benchmark", F.lit(False))
    classified = Q.classify_cells(cells)
    clean = Q.clean_prices(classified)
    found = {(r.quote_id, r.reason) for r in Q.rejected_quotes(classified, clean).collect()}
    assert found == {(1, "superseded"), (4, "bad_date")}
    assert "SortMergeJoin" not in _unassisted_plan(spark, lambda: Q.rejected_quotes(classified, clean))


def test_cells_are_dealt_out_by_series_once_and_not_merged_before(spark):
    """Merging cells that hardly ever repeat before the shuffle fills memory and disk for nothing."""
    from betaframe.operators import panel as P
    from betaframe.sources import quotes as Q

    cells = spark.createDataFrame(
        [(1, 1, "A", 1, "5/1/2015", "10"), (2, 1, "A", 2, "5/1/2015", "11"), (3, 1, "A", 3, "7/1/2015", "12"), (4, 1, "A", 4, "no date", "13")],
        "quote_id long, study_id long, series string, row_no int, date_text string, price_text string",
    ).withColumn("is_benchmark", F.lit(False))
    prices = P.with_next_dates(Q.clean_prices(Q.classify_cells(cells)))
    found = [(r.obs_date.day, r.price, r.row_no, r.first_row_no, r.next_date and r.next_date.day) for r in prices.collect()]
    assert sorted(found) == [(5, 11.0, 2, 1, 7), (7, 12.0, 3, 3, None)]
    plan = _unassisted_plan(spark, lambda: prices.select("*"))
    assert plan.count("Exchange hashpartitioning(") == 1 and "Aggregate" not in plan


def test_moment_estimator_shares_the_regressions_of_least_squares(spark, data_root):
    import os

    from betaframe.plans.study import BetaStudy
    from betaframe.sources.tables import StudyTables

    study = BetaStudy(StudyTables.read(spark, os.path.join(data_root, "sf0.001")))
    assert study.with_params(study.params.with_(method="moments")).moments is study.moments


def test_sampling_rules_share_the_price_histories(spark, data_root):
    import os

    from betaframe.plans.study import BetaStudy
    from betaframe.sources.tables import StudyTables

    study = BetaStudy(StudyTables.read(spark, os.path.join(data_root, "sf0.001")))
    loose = study.with_params(study.params.with_(strict=False))
    assert set(loose.returns.inputFiles()) >= set(study.histories.inputFiles())
