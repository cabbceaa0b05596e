"""Ready-to-run jobs, one per study result, each taking (spark, tables_dir).

``tables_dir`` is a folder holding the study tables as Parquet files (see
:mod:`betaframe.sources.tables`). Each job builds the plan of its result
and returns it as a DataFrame; nothing is collected. Jobs that must also
leave files behind (clean prices and quarantine, the fits table, report
CSV files) write them under a fresh folder inside the session's checkpoint
folder, which on a cluster is shared storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaframe.operators import betas as B
from betaframe.operators import comovement as M
from betaframe.operators import comparables as C
from betaframe.operators import diagnostics as D
from betaframe.operators import dynamics as Y
from betaframe.operators import intervals as I
from betaframe.operators import panel as P
from betaframe.operators import regression as G
from betaframe.operators import report as R
from betaframe.operators import resistant as V
from betaframe.operators import returns as T
from betaframe.operators import sampling as S
from betaframe.params import DEFAULT_PARAMS, BetaParams
from betaframe.plans import backtest as A
from betaframe.plans import pipeline
from betaframe.plans.session import run_folder
from betaframe.sources import capital as K
from betaframe.sources import name_matches as N
from betaframe.sources import quotes as Q
from betaframe.sources import sheets as H
from betaframe.sources import splits as L
from betaframe.sources.tables import StudyTables, read_table


def _study(spark: SparkSession, tables_dir: str, params: BetaParams = DEFAULT_PARAMS) -> "pipeline.BetaStudy":
    return pipeline.BetaStudy(StudyTables.read(spark, tables_dir), params)


STUDY_RESULTS: dict = {}


def _study_result(fn):
    """Register ``fn(study)`` and return the job ``(spark, tables_dir)`` built on it."""
    STUDY_RESULTS[fn.__name__] = fn

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_study(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__qualname__ = fn.__qualname__
    job.__doc__ = fn.__doc__
    return job


def study_result(study: "pipeline.BetaStudy", name: str) -> DataFrame:
    """Result ``name`` of an already built study, as the job of that name returns it."""
    return STUDY_RESULTS[name](study)


# Ingestion ------------------------------------------------------------------


@_study_result
def series_layout(s: "pipeline.BetaStudy") -> DataFrame:
    """Sheet column in force of every universe series of every study."""
    return s.layout.select("study_id", "series", "col_idx", "n_columns", "found")


def quote_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean typed daily prices; writes the clean table and the quarantine."""
    out = run_folder(spark, "quote_ingest")
    return pipeline.ingest_quotes(StudyTables.read(spark, tables_dir), out)


@_study_result
def rejected_quotes(s: "pipeline.BetaStudy") -> DataFrame:
    """In-force quote cells the cleaning rules reject, with the reason."""
    return s.rejected


def consolidated_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One agreed price history per stock and index over all studies; writes it as a table."""
    out = out_dir or run_folder(spark, "consolidated_prices")
    t = StudyTables.read(spark, tables_dir)
    prices = Q.consolidated_prices(Q.quote_ingest(t.quotes, t.studies, t.members))
    prices.write.mode("overwrite").parquet(f"{out}/consolidated_prices")
    return spark.read.parquet(f"{out}/consolidated_prices")


def split_adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agreed price histories with stock splits found and earlier prices adjusted for them."""
    return L.split_adjusted_prices(consolidated_prices(spark, tables_dir), read_table(spark, tables_dir, "benchmarks"))


def peer_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comparables suggested for each study's target from the stocks of all studies."""
    t = StudyTables.read(spark, tables_dir)
    return M.peer_candidates(consolidated_prices(spark, tables_dir), t.studies, t.members)


def index_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock measured against every market index, the best explaining one first."""
    t = StudyTables.read(spark, tables_dir)
    benchmarks = read_table(spark, tables_dir, "benchmarks")
    return M.index_comparison(consolidated_prices(spark, tables_dir), t.studies, t.members, benchmarks)


def capital_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equity and debt shares and debt-to-equity per study and company."""
    return K.capital_ingest(read_table(spark, tables_dir, "capital_rows"))


def rejected_capital_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital lines that cannot be used, with the reason."""
    return K.rejected_capital_lines(read_table(spark, tables_dir, "capital_rows"))


def capital_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies stated several times in a study, and lines naming no member."""
    return K.capital_restatements(read_table(spark, tables_dir, "capital_rows"), read_table(spark, tables_dir, "members"))


def capital_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that capital lines naming no member of their study may mean."""
    return N.capital_name_matches(read_table(spark, tables_dir, "capital_rows"), read_table(spark, tables_dir, "members"))


def leverage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: shares, debt-to-equity, tax rate and relevering factor."""
    return C.leverage_profile(read_table(spark, tables_dir, "members"), K.capital_ingest(read_table(spark, tables_dir, "capital_rows")))


def sheet_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding, line endings, size and headers of each raw sheet file."""
    return H.sheet_file_profile(read_table(spark, tables_dir, "sheet_files"))


def sheet_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded raw sheet files unpivoted into date/price text cells in force."""
    t = StudyTables.read(spark, tables_dir)
    return H.sheet_file_ingest(t.sheet_files, t.studies, t.members)


def sheet_quote_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell-for-cell agreement of raw sheet files and loaded quotes."""
    t = StudyTables.read(spark, tables_dir)
    return H.sheet_quote_reconciliation(t.sheet_files, t.quotes)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote cells delivered more than once, per sheet."""
    return D.duplicate_deliveries(read_table(spark, tables_dir, "quotes"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late quotes arrive after their trade date, per sheet and series."""
    return D.late_arrivals(read_table(spark, tables_dir, "quotes"))


@_study_result
def shadowed_columns(s: "pipeline.BetaStudy") -> DataFrame:
    """Older copies of a series further left in a sheet against the copy in force."""
    return D.shadowed_columns(s.tables.quotes, s.tables.studies, s.layout)


@_study_result
def sheet_quality_scorecard(s: "pipeline.BetaStudy") -> DataFrame:
    """Per study: in-force cells used and rejected by reason, unmatched headers."""
    return D.sheet_quality_scorecard(s.tables.studies, s.tables.quotes, s.universe, s.layout, s.clean, s.rejected)


def study_input_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set-up checks of every study before it is run."""
    t = StudyTables.read(spark, tables_dir)
    return D.study_input_validation(t.studies, t.members, t.quotes, t.benchmarks, t.capital_rows)


# Panel ----------------------------------------------------------------------


@_study_result
def short_series(s: "pipeline.BetaStudy") -> DataFrame:
    """Clean rows per study series and whether the series is long enough."""
    return s.shorts.drop("first_date")


@_study_result
def coverage_dates(s: "pipeline.BetaStudy") -> DataFrame:
    """Per study calendar date: stocks priced and whether the date is kept."""
    return s.coverage.drop("idx")


@_study_result
def study_panel(s: "pipeline.BetaStudy") -> DataFrame:
    """The aligned, carried-forward daily panel of every study."""
    return s.panel.drop("is_benchmark")


@_study_result
def panel_profile(s: "pipeline.BetaStudy") -> DataFrame:
    """Clean rows, panel size and range, and filled rows per study series."""
    return P.panel_profile(s.panel, s.shorts)


@_study_result
def panel_wide_view(s: "pipeline.BetaStudy") -> DataFrame:
    """The panel in wide form: a map of prices per study and date."""
    return P.panel_wide_view(s.panel)


@_study_result
def stale_price_runs(s: "pipeline.BetaStudy") -> DataFrame:
    """Stretches of five or more panel dates a series only carries forward."""
    return P.stale_price_runs(s.steps, s.calendar, s.starts)


@_study_result
def benchmark_coverage(s: "pipeline.BetaStudy") -> DataFrame:
    """Per market index: studies using it and its span of clean prices."""
    return D.benchmark_coverage(s.tables.benchmarks, s.tables.studies, s.shorts, s.clean)


# Samples and returns --------------------------------------------------------


@_study_result
def horizon_windows(s: "pipeline.BetaStudy") -> DataFrame:
    """Trailing window of each study and horizon and the panel dates inside."""
    return S.horizon_windows(s.dates, s.params)


@_study_result
def weekday_samples(s: "pipeline.BetaStudy") -> DataFrame:
    """Weekly sample dates surviving the window and the strict cadence rule."""
    return s.samples.drop("prev_date")


@_study_result
def weekly_returns(s: "pipeline.BetaStudy") -> DataFrame:
    """Returns of every panel series between consecutive sample dates."""
    return s.returns.drop("is_benchmark")


@_study_result
def weekly_returns_loose(s: "pipeline.BetaStudy") -> DataFrame:
    """Weekly returns without the strict cadence rule."""
    return T.weekly_returns(s.histories, S.loose_samples(s.windows, s.params)).drop("is_benchmark")


@_study_result
def cadence_audit(s: "pipeline.BetaStudy") -> DataFrame:
    """Gaps other than 7 days between consecutive complete return dates."""
    return T.cadence_audit(s.returns, s.counts, s.params)


@_study_result
def return_date_filters(s: "pipeline.BetaStudy") -> DataFrame:
    """For every sample return date, the rule that removes it, if any."""
    return T.return_date_filters(s.verdicts)


@_study_result
def min_obs_samples(s: "pipeline.BetaStudy") -> DataFrame:
    """Samples with enough usable return dates."""
    return s.samples_kept


@_study_result
def sample_attrition(s: "pipeline.BetaStudy") -> DataFrame:
    """Dates kept by each stage of every study sample."""
    return D.sample_attrition(s.dates, s.windows, s.verdicts, s.params)


@_study_result
def beta_pairs(s: "pipeline.BetaStudy") -> DataFrame:
    """Stock returns paired with the benchmark return of the same date."""
    return s.pairs


@_study_result
def return_span_profile(s: "pipeline.BetaStudy") -> DataFrame:
    """Regression dates spanning one week and longer gaps, per sample."""
    return T.return_span_profile(s.pairs)


# Regressions ----------------------------------------------------------------


@_study_result
def beta_fits(s: "pipeline.BetaStudy") -> DataFrame:
    """Least-squares fits with the divisor-n standard error."""
    return s.fits


def study_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weekly regression across all studies; writes the fits table by study."""
    out = run_folder(spark, "study_fits")
    return pipeline.write_fits(_study(spark, tables_dir), out)


@_study_result
def beta_fits_textbook(s: "pipeline.BetaStudy") -> DataFrame:
    """Least-squares fits with the textbook standard error."""
    return G.ols_fits(s.moments, se_ddof=2)


@_study_result
def beta_fits_moments(s: "pipeline.BetaStudy") -> DataFrame:
    """Covariance-over-variance betas with the correlation t statistic."""
    return G.moment_fits(s.moments)


def beta_fits_threshold_p(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fits with the coarse threshold p-value."""
    fits = G.ols_fits(_study(spark, tables_dir).moments, p_mode="threshold")
    return fits.select("study_id", "horizon", "weekday", "series", "t_statistic", "p_value")


@_study_result
def ols_residuals(s: "pipeline.BetaStudy") -> DataFrame:
    """Fitted values, residuals and MSE of every regression observation."""
    return G.ols_residuals(s.pairs, s.fits)


@_study_result
def method_comparison(s: "pipeline.BetaStudy") -> DataFrame:
    """Least-squares and moment estimators side by side."""
    return G.method_comparison(s.fits, G.moment_fits(s.moments))


def student_t_p_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sided Student-t p-values of the fits' t statistics."""
    fits = _study(spark, tables_dir).fits.select("t_statistic", (F.col("observations") - 2).alias("dof"))
    return G.student_t_p_values(fits)


@_study_result
def weekday_matrix(s: "pipeline.BetaStudy") -> DataFrame:
    """Horizon-by-weekday grids of beta, R squared and observations."""
    return D.weekday_matrix(s.fits, s.params)


@_study_result
def weekday_stability(s: "pipeline.BetaStudy") -> DataFrame:
    """Variation of beta and R squared across weekdays."""
    return D.weekday_stability(s.fits, s.params)


# Betas ----------------------------------------------------------------------


@_study_result
def horizon_betas(s: "pipeline.BetaStudy") -> DataFrame:
    """Mean weekday beta per study, stock and horizon."""
    return B.horizon_betas(s.fits)


@_study_result
def study_company_betas(s: "pipeline.BetaStudy") -> DataFrame:
    """Horizon betas and the weighted beta per study and stock."""
    return s.betas


def as_of_study_betas(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Company betas from the quotes loaded by ``as_of``."""
    t = StudyTables.read(spark, tables_dir)
    return pipeline.as_of_company_betas(t, as_of)


@_study_result
def true_weekly_betas(s: "pipeline.BetaStudy") -> DataFrame:
    """Horizon and weighted betas from returns spanning exactly 7 days."""
    return pipeline.true_weekly_betas(s)


@_study_result
def beta_horizon_drift(s: "pipeline.BetaStudy") -> DataFrame:
    """Change of each stock's beta from the long horizons to the short one."""
    return B.beta_horizon_drift(s.betas)


@_study_result
def cross_study_ticker_betas(s: "pipeline.BetaStudy") -> DataFrame:
    """Spread of a ticker's weighted beta across studies."""
    return B.cross_study_ticker_betas(s.betas)


@_study_result
def universe_beta_quantiles(s: "pipeline.BetaStudy") -> DataFrame:
    """Approximate deciles of all weighted betas."""
    return B.universe_beta_quantiles(s.betas)


@_study_result
def rolling_betas(s: "pipeline.BetaStudy") -> DataFrame:
    """Beta of every stock over a moving window of 52 weeks."""
    whole = s.with_params(s.params.with_horizons((0, 1.0)))
    return B.rolling_betas(whole.returns, whole.verdicts)


@_study_result
def thin_trading_betas(s: "pipeline.BetaStudy") -> DataFrame:
    """Betas of stocks that follow the market with a delay, next to the plain ones."""
    return V.thin_trading_betas(s.pairs, s.returns, s.betas, s.params)


@_study_result
def robust_betas(s: "pipeline.BetaStudy") -> DataFrame:
    """Betas that a few extreme weeks cannot distort, next to the plain ones."""
    return V.robust_betas(s.pairs, s.fits, s.betas, s.params)


@_study_result
def beta_breaks(s: "pipeline.BetaStudy") -> DataFrame:
    """The date at which each stock's market sensitivity changed most."""
    return Y.beta_breaks(s.pairs)


@_study_result
def filtered_betas(s: "pipeline.BetaStudy") -> DataFrame:
    """Each stock's beta as known after every weekly return."""
    return Y.filtered_betas(s.pairs, s.fits)


@_study_result
def blend_backtest(s: "pipeline.BetaStudy") -> DataFrame:
    """Recommended betas of past year ends against the target's beta over the three years that followed."""
    return A.blend_backtest(s)


@_study_result
def beta_intervals(s: "pipeline.BetaStudy") -> DataFrame:
    """A 95% interval for every beta in the study reports."""
    return I.beta_intervals(s.pairs, s.report, s.tables.members, s.betas, s.capital, s.params)


@_study_result
def settings_comparison(s: "pipeline.BetaStudy") -> DataFrame:
    """Every study's headline under other estimators, horizons and sampling rules."""
    return pipeline.compare_settings(s)


# Comparables and report -----------------------------------------------------


@_study_result
def asset_betas_all(s: "pipeline.BetaStudy") -> DataFrame:
    """Unlevered beta of every member with a beta and a capital line."""
    return C.asset_betas_all(s.tables.members, s.betas, s.capital)


@_study_result
def study_peers(s: "pipeline.BetaStudy") -> DataFrame:
    """Each peer's leverage, asset beta and relevered beta."""
    return s.peers


@_study_result
def study_peer_stats(s: "pipeline.BetaStudy") -> DataFrame:
    """Industry statistics of each study's peers."""
    return s.peer_stats


@_study_result
def study_blends(s: "pipeline.BetaStudy") -> DataFrame:
    """The five recommended blends per study."""
    return s.blends.drop("position")


@_study_result
def blend_weight_sweep(s: "pipeline.BetaStudy") -> DataFrame:
    """Blended beta for target weights 0 to 1 in steps of 0.05."""
    return C.blend_weight_sweep(s.targets, s.peer_stats)


@_study_result
def relever_sensitivity(s: "pipeline.BetaStudy") -> DataFrame:
    """Peers' mean relevered beta over a grid of target debt-to-equity."""
    return C.relever_sensitivity(s.tables.members, s.betas, s.capital, s.peers)


@_study_result
def peer_histogram(s: "pipeline.BetaStudy") -> DataFrame:
    """Six equal-width bins of each study's relevered peer betas."""
    return C.peer_histogram(s.peers)


@_study_result
def peer_comparison(s: "pipeline.BetaStudy") -> DataFrame:
    """Original against relevered beta per peer, for charting."""
    return C.peer_comparison(s.peers)


@_study_result
def peer_usage(s: "pipeline.BetaStudy") -> DataFrame:
    """Per ticker: studies listing it and studies where it is used as a peer."""
    return C.peer_usage(s.tables.members, s.peers)


@_study_result
def study_headline(s: "pipeline.BetaStudy") -> DataFrame:
    """One headline row per study."""
    return C.study_headline(s.targets, s.peer_stats, s.blends)


@_study_result
def unmatched_members(s: "pipeline.BetaStudy") -> DataFrame:
    """Members that drop out of a study and the first reason why."""
    return D.unmatched_members(s.tables.members, s.layout, s.shorts, s.betas, s.capital)


@_study_result
def study_run_status(s: "pipeline.BetaStudy") -> DataFrame:
    """One status row per study from the complete run."""
    return s.run_status


def study_beta_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The complete study for every study: report rows, with files written.

    Without ``out_dir`` this and the jobs below write to a fresh folder. A
    second run with the same ``out_dir`` overwrites the files of the first.
    """
    out = out_dir or run_folder(spark, "study_beta_report")
    return pipeline.run_analysis(StudyTables.read(spark, tables_dir), out).report


def report_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each study's report CSV file, written and returned line by line."""
    out = out_dir or run_folder(spark, "report_csv_export")
    return pipeline.export_report_csv(_study(spark, tables_dir), out)


def study_from_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report of every study whose price sheet and capital-structure CSV were delivered as files."""
    out = out_dir or run_folder(spark, "study_from_files")
    return pipeline.run_from_files(read_table(spark, tables_dir, "study_files"), StudyTables.read(spark, tables_dir), out).report


def peer_group_betas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each study's target valued against its alternative sets of peers."""
    s = _study(spark, tables_dir)
    relevered = C.relevered_peers(s.tables.members, s.betas, s.capital)
    groups = read_table(spark, tables_dir, "peer_groups")
    return C.peer_group_betas(groups, s.tables.studies, s.tables.members, relevered, s.targets, s.params)


def report_table_upsert(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, study_ids: DataFrame | None = None
) -> DataFrame:
    """Reports merged into a standing report table: those of ``study_ids``, or of all studies.

    Rows of studies that a run does not cover stay as they are.
    """
    out = out_dir or run_folder(spark, "report_table_upsert")
    return pipeline.upsert_reports(StudyTables.read(spark, tables_dir), out, study_ids)


def study_batch_resume(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All studies run in resumable batches; the final status per study.

    A second run with the same ``out_dir`` skips the studies already finished.
    """
    out = out_dir or run_folder(spark, "study_batch_resume")
    return pipeline.run_in_batches(StudyTables.read(spark, tables_dir), out)


# Results of jobs that also write files or read single tables, computed from
# an already built study without the files.
STUDY_RESULTS.update(
    {
        "quote_ingest": lambda s: s.clean.select(*pipeline.CLEAN_COLUMNS),
        "capital_ingest": lambda s: s.capital,
        "rejected_capital_lines": lambda s: K.rejected_capital_lines(s.tables.capital_rows),
        "leverage_profile": lambda s: C.leverage_profile(s.tables.members, s.capital),
        "study_fits": lambda s: s.fits,
        "beta_fits_threshold_p": lambda s: G.ols_fits(s.moments, p_mode="threshold").select(
            "study_id", "horizon", "weekday", "series", "t_statistic", "p_value"
        ),
        "study_beta_report": lambda s: s.report,
    }
)
