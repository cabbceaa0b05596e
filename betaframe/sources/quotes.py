"""Ingestion of delivered quote cells into clean daily prices.

A study's price sheet is a grid whose row 0 names each series. The loader has
already split it into date/price cell pairs (the ``quotes`` table). Here the
cells are matched to each study's universe, the column in force is chosen for
every series (the rightmost one wins), the text is typed and checked, and the
cells that cannot be used are set aside with a reason.

The plan reads ``quotes`` twice: once for its tiny header projection
``(sheet, series, col_idx)``, which collapses to a few rows per sheet before
any shuffle, and once for the cells, which meet the broadcast in-force
headers in a single equi-join, so the cells themselves are never shuffled
before they are dealt out by series. Exact copies of a delivered cell need no separate
de-duplication pass for the clean table, because one value is kept per
(study, series, date) whatever the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaframe.functions.joins import broadcast_bounded, deal_out, table_rows
from betaframe.functions.text import parse_decimal, parse_dmy_date
from betaframe.params import DEFAULT_PARAMS, BetaParams

# Reasons for setting a cell aside, in the order the rules are applied.
REJECT_REASONS = ("bad_date", "bad_price", "out_of_bounds", "before_start", "superseded")


def study_universe(studies: DataFrame, members: DataFrame) -> DataFrame:
    """The series each study needs: its members' tickers plus its benchmark.

    Returns ``study_id, series, is_benchmark``; a ticker that is also the
    benchmark counts as the benchmark.
    """
    listed = members.select("study_id", "series", F.lit(False).alias("is_benchmark"))
    bench = studies.select("study_id", F.col("benchmark").alias("series"), F.lit(True).alias("is_benchmark"))
    return listed.unionByName(bench).groupBy("study_id", "series").agg(F.max("is_benchmark").alias("is_benchmark"))


def sheet_headers(quotes: DataFrame, studies: DataFrame) -> DataFrame:
    """Distinct header cells of each study's sheet: ``study_id, sheet, series, col_idx``."""
    heads = quotes.select("sheet", "series", "col_idx").distinct()
    return heads.join(studies.select("study_id", "sheet"), "sheet")


def series_layout(quotes: DataFrame, studies: DataFrame, members: DataFrame) -> DataFrame:
    """Which sheet column holds each universe series of each study.

    A header must equal the series exactly (case and blanks count). When a
    series heads several columns the rightmost one is in force. Universe
    series absent from the sheet get ``found = false``.

    Returns ``study_id, series, col_idx, n_columns, found, is_benchmark``.
    """
    universe = study_universe(studies, members)
    found = (
        sheet_headers(quotes, studies)
        .join(universe.select("study_id", "series"), ["study_id", "series"])
        .groupBy("study_id", "series")
        .agg(F.max("col_idx").alias("col_idx"), F.count_distinct("col_idx").alias("n_columns"))
    )
    return (
        universe.join(found, ["study_id", "series"], "left")
        .select(
            "study_id",
            "series",
            "col_idx",
            F.coalesce("n_columns", F.lit(0)).cast("bigint").alias("n_columns"),
            F.col("col_idx").isNotNull().alias("found"),
            "is_benchmark",
        )
    )


def in_force_cells(quotes: DataFrame, studies: DataFrame, members: DataFrame) -> DataFrame:
    """Quote cells of the column in force of every universe series.

    Returns the quote columns plus ``study_id`` and ``is_benchmark``. Repeated
    deliveries of a cell are still present.

    The in-force headers hold at most one row per universe series, so their
    row count is bounded by the members and studies tables; within the
    broadcast limit they are broadcast and the cells are never shuffled.
    """
    layout = series_layout(quotes, studies, members).filter("found")
    heads = layout.join(studies.select("study_id", "sheet"), "study_id").select(
        "sheet", "series", "col_idx", "study_id", "is_benchmark"
    )
    heads = broadcast_bounded(heads, table_rows(members, studies))
    return quotes.select("quote_id", "sheet", "series", "col_idx", "row_no", "date_text", "price_text", "loaded_at").join(
        heads, ["sheet", "series", "col_idx"]
    )


def classify_cells(cells: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Type the cell texts and name the first cleaning rule each cell fails.

    Adds ``obs_date``, ``price`` and ``reason`` (NULL for a usable cell). The
    rule on repeated dates ('superseded') needs the other cells of the series
    and is applied by :func:`clean_prices` and :func:`rejected_quotes`.
    """
    obs_date = parse_dmy_date(F.col("date_text"), params.date_format)
    price = parse_decimal(F.col("price_text"))
    out = cells.withColumn("obs_date", obs_date).withColumn("price", price)
    in_bounds = (F.col("price") > F.lit(params.min_price)) & (F.col("price") < F.lit(params.max_price))
    early = F.lit(False) if params.start_date is None else F.col("obs_date") < F.lit(params.start_date)
    reason = (
        F.when(F.col("obs_date").isNull(), F.lit("bad_date"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
        .when(~in_bounds, F.lit("out_of_bounds"))
        .when(early, F.lit("before_start"))
    )
    return out.withColumn("reason", reason)


def clean_prices(classified: DataFrame, rows: int | None = None) -> DataFrame:
    """One clean price per study, series and date from classified cells.

    When a date repeats within a series the cell with the larger ``row_no``
    wins; repeated deliveries of one cell collapse here too.

    Cells are dealt out by series and put in order, so a task needs room for
    one sort only. Nearly every cell is a date of its own: merging them before
    the shuffle would fill memory and disk without sending fewer. ``rows``,
    about how many cells there are, sets the number of tasks.

    The filter comes after the windows on purpose: one on ``reason`` would be
    pushed into the scan with the parse expressions inlined several times over.

    Returns ``study_id, series, obs_date, price, is_benchmark, row_no,
    first_row_no``; the last two differ where a date repeats.
    """
    ok = F.col("reason").isNull()
    cells = classified.select(
        "study_id", "series", "obs_date", F.when(ok, F.col("price")).alias("price"), "is_benchmark", F.when(ok, F.col("row_no")).alias("row_no")
    )
    cells = deal_out(cells, rows, "study_id", "series")
    same_date = Window.partitionBy("study_id", "series", "obs_date").orderBy("row_no", "price")
    return (
        cells.withColumn("first_row_no", F.min("row_no").over(same_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_last", F.lead(F.lit(False), 1, True).over(same_date))
        .filter(F.col("_last") & F.col("row_no").isNotNull())
        .drop("_last")
    )


def typed_prices(prices: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Clean prices from an already typed price table.

    ``prices`` holds ``study_id, series, obs_date, price, is_benchmark``. The
    price bounds and the start date apply as to quote cells; a date repeated
    within a series keeps its largest price, so the result is one row per
    study, series and date.
    """
    keep = (F.col("price") > F.lit(params.min_price)) & (F.col("price") < F.lit(params.max_price)) & F.col("obs_date").isNotNull()
    if params.start_date is not None:
        keep = keep & (F.col("obs_date") >= F.lit(params.start_date))
    return (
        prices.filter(keep)
        .repartition("study_id", "series")
        .groupBy("study_id", "series", "obs_date")
        .agg(F.max("price").alias("price"), F.max("is_benchmark").alias("is_benchmark"))
        .withColumn("row_no", F.lit(None).cast("int"))
        .withColumn("first_row_no", F.lit(None).cast("int"))
    )


def rejected_quotes(classified: DataFrame, clean: DataFrame) -> DataFrame:
    """In-force cells the cleaning rules reject, one row per ``quote_id``.

    One pass over the classified cells: each meets the row kept for its
    study, series and date if that date repeats, and a usable cell with a
    smaller ``row_no`` than the kept one is 'superseded'. Repeated dates are
    counted and, being few, broadcast, so the cells are not shuffled. When two studies share a sheet the same cell is in force
    in both; the row of the smaller ``study_id`` is reported.

    Returns ``quote_id, study_id, series, row_no, date_text, price_text, reason``.
    """
    cols = ["quote_id", "study_id", "series", "row_no", "date_text", "price_text", "reason"]
    repeated = clean.filter(F.col("first_row_no") < F.col("row_no"))
    kept = repeated.select("study_id", "series", "obs_date", F.col("row_no").alias("kept_row_no"))
    kept = broadcast_bounded(kept, kept.count())
    reason = F.coalesce(F.col("reason"), F.when(F.col("row_no") < F.col("kept_row_no"), F.lit("superseded")))
    flagged = (
        classified.join(kept, ["study_id", "series", "obs_date"], "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
    )
    picked = flagged.groupBy("quote_id").agg(F.min_by(F.struct(*cols[1:]), "study_id").alias("r"))
    return picked.select("quote_id", *[F.col(f"r.{c}").alias(c) for c in cols[1:]])


def quote_ingest(quotes: DataFrame, studies: DataFrame, members: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Clean typed daily prices per study and series.

    Returns ``study_id, series, obs_date, price, is_benchmark``.
    """
    classified = classify_cells(in_force_cells(quotes, studies, members), params)
    return clean_prices(classified, table_rows(quotes)).select("study_id", "series", "obs_date", "price", "is_benchmark")


def consolidated_prices(clean: DataFrame) -> DataFrame:
    """One agreed price per series and date from the clean prices of all studies.

    The price that most studies give stands; among equally frequent ones, that
    of the largest ``study_id``. ``spread_pct`` is how far the highest lies above the lowest.

    Returns ``series, obs_date, price, n_studies, n_prices, spread_pct``.
    """
    given = clean.groupBy("series", "obs_date", "price").agg(
        F.count(F.lit(1)).alias("n"), F.max("study_id").alias("last_study")
    )
    return given.groupBy("series", "obs_date").agg(
        F.max_by("price", F.struct("n", "last_study")).alias("price"),
        F.sum("n").alias("n_studies"),
        F.count(F.lit(1)).alias("n_prices"),
        ((F.max("price") / F.min("price") - F.lit(1.0)) * F.lit(100.0)).alias("spread_pct"),
    )
