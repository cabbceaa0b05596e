"""End-to-end runs of the beta study: ingestion with quarantine, the full
analysis with its files, point-in-time reruns, and resumable batch runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaframe.functions.joins import broadcast_bounded, table_rows
from betaframe.operators import comparables as C
from betaframe.operators import diagnostics as D
from betaframe.operators import regression as G
from betaframe.operators import report as R
from betaframe.operators import returns as T
from betaframe.operators import sampling as S
from betaframe.operators.betas import company_betas
from betaframe.params import DEFAULT_PARAMS, BetaParams
from betaframe.plans.study import BetaStudy
from betaframe.plans.upsert import StudyTable
from betaframe.sources import capital as K
from betaframe.sources import quotes as Q
from betaframe.sources import sheets as H
from betaframe.sources.delivered import study_file
from betaframe.sources.report_csv import write_report_csv
from betaframe.sources.tables import StudyTables, write_by_study

__all__ = [
    "BetaStudy",
    "AnalysisResult",
    "ingest_quotes",
    "write_fits",
    "as_of_company_betas",
    "true_weekly_betas",
    "run_analysis",
    "export_report_csv",
    "upsert_reports",
    "run_in_batches",
    "restrict_to_studies",
    "study_of_files",
    "run_from_files",
    "run_single_study",
    "compare_settings",
]

CLEAN_COLUMNS = ["study_id", "series", "obs_date", "price", "is_benchmark"]


def ingest_quotes(tables: StudyTables, out_dir: str, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Write the clean price table and the quarantine of rejected cells.

    Writes ``<out_dir>/clean_prices`` (partitioned by study, with the sheet
    ``row_no`` each price came from) and ``<out_dir>/rejected_quotes``; the
    quarantine is found against the clean table as written, so the clean
    aggregate runs once. Returns the clean table as written.
    """
    study = BetaStudy(tables, params, materialize=False)
    spark = tables.quotes.sparkSession
    write_by_study(study.clean.select(*CLEAN_COLUMNS, "row_no", "first_row_no"), f"{out_dir}/clean_prices", ("series", "obs_date"))
    written = spark.read.parquet(f"{out_dir}/clean_prices")
    Q.rejected_quotes(study.classified, written).write.mode("overwrite").parquet(f"{out_dir}/rejected_quotes")
    return written.select(*CLEAN_COLUMNS)


def write_fits(study: BetaStudy, out_dir: str) -> DataFrame:
    """Write the fits table partitioned by study and return it as written."""
    spark = study.tables.quotes.sparkSession
    write_by_study(study.fits, f"{out_dir}/fits", ("horizon", "weekday", "series"))
    return spark.read.parquet(f"{out_dir}/fits").select(*G.FIT_COLUMNS)


def as_of_company_betas(tables: StudyTables, as_of: dt.datetime, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """Company betas from the quotes loaded by ``as_of``, as a past run saw them.

    The load-time filter reaches the Parquet scan, so older reruns read less.
    """
    past = tables.with_quotes(tables.quotes.filter(F.col("loaded_at") <= F.lit(as_of)))
    betas = BetaStudy(past, params).betas
    return betas.select(F.lit(as_of).cast("timestamp").alias("as_of"), *betas.columns)


def true_weekly_betas(study: BetaStudy) -> DataFrame:
    """Company betas from loose weekly returns that span exactly one cadence step.

    The span of a return is a property of its date, so keeping 7-day spans
    removes whole dates; the usual date rules, the minimum sample size, the
    pairing and the least-squares fit then apply unchanged.
    """
    p = study.params
    loose = T.weekly_returns(study.histories, S.loose_samples(study.windows, p)).filter(F.col("span_days") == p.step_days)
    verdicts = T.date_verdicts(loose, study.counts, p)
    kept = T.min_obs_samples(verdicts, p)
    pairs = T.beta_pairs(loose, T.usable_dates(verdicts, kept))
    fits = G.ols_fits(G.regression_moments(pairs), p.se_ddof)
    return company_betas(fits, p)


@dataclass
class AnalysisResult:
    """Relations of a complete run and the folder holding its files."""

    study: BetaStudy
    report: DataFrame
    status: DataFrame
    out_dir: str


def run_analysis(
    tables: StudyTables,
    out_dir: str,
    params: BetaParams = DEFAULT_PARAMS,
    on_failure: str = "record",
    skip_invalid: bool = False,
) -> AnalysisResult:
    """Run every study end to end and write its files.

    Writes under ``out_dir``: ``clean_prices`` and ``rejected_quotes`` (the
    quarantine), ``capital`` and ``rejected_capital_lines``, ``report_csv``
    (one CSV per study), ``report`` and ``run_status``. A study whose
    benchmark or target lacks prices produces no report and is recorded in
    ``run_status`` with the reason; with ``on_failure='raise'`` such a study
    raises instead. Any other study is reported with what its data allow: one
    without peers or capital lines keeps its target and recommendation rows.
    With ``skip_invalid`` studies that fail a set-up check are left out, and
    ``invalid_studies`` says why.
    """
    spark = tables.quotes.sparkSession
    if skip_invalid:
        tables = valid_studies(tables, out_dir)
    study = BetaStudy(tables, params, materialize=True)
    write_by_study(study.clean.select(*CLEAN_COLUMNS), f"{out_dir}/clean_prices", ("series", "obs_date"))
    study.rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected_quotes")
    study.capital.write.mode("overwrite").parquet(f"{out_dir}/capital")
    K.rejected_capital_lines(tables.capital_rows).write.mode("overwrite").parquet(f"{out_dir}/rejected_capital_lines")
    study.run_status.write.mode("overwrite").parquet(f"{out_dir}/run_status")
    status = spark.read.parquet(f"{out_dir}/run_status")
    if on_failure == "raise":
        n_failed = status.filter(F.col("status").isin("no_benchmark", "no_target_beta")).count()
        if n_failed:
            raise ValueError(f"{n_failed} studies lack benchmark or target prices; see {out_dir}/run_status")
    study.report.write.mode("overwrite").parquet(f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report").select(*R.REPORT_COLUMNS)
    write_report_csv(R.report_lines(report), f"{out_dir}/report_csv")
    return AnalysisResult(study, report, status, out_dir)


def study_of_files(study_files: DataFrame, tables: StudyTables, params: BetaParams = DEFAULT_PARAMS) -> BetaStudy:
    """The study plan over delivered price sheets and capital-structure CSV files.

    ``study_files`` (file_id, study_id, kind, body) holds files of kind
    ``prices`` and ``capital``; of several the one with the largest file_id is
    in force. A study lacking either is left out.
    """
    last = study_files.groupBy("study_id", "kind").agg(F.max("file_id").alias("file_id"))
    both = last.groupBy("study_id").agg(F.count_if(F.col("kind").isin("prices", "capital")).alias("n")).filter("n = 2")
    tables = restrict_to_studies(tables, both)
    in_force = last.join(tables.studies.select("study_id", "sheet"), "study_id")
    files = study_files.select("file_id", "body").join(in_force, "file_id")

    cells = H.sheet_file_ingest(files.filter("kind = 'prices'"), tables.studies, tables.members)
    universe = Q.study_universe(tables.studies, tables.members).join(tables.studies.select("study_id", "sheet"), "study_id")
    universe = broadcast_bounded(universe, table_rows(tables.members, tables.studies))
    prices = Q.clean_prices(Q.classify_cells(cells.join(universe, ["sheet", "series"]), params))
    capital = K.capital_ingest(H.capital_file_lines(files.filter("kind = 'capital'")))
    return BetaStudy(tables, params, prices=prices, capital=capital)


def run_from_files(
    study_files: DataFrame, tables: StudyTables, out_dir: str, params: BetaParams = DEFAULT_PARAMS
) -> AnalysisResult:
    """Run each study from its delivered price sheet and capital-structure CSV.

    See :func:`study_of_files` for the files. Writes ``run_status``, which
    names the studies without benchmark or target prices, ``report`` and
    ``report_csv`` under ``out_dir``, overwriting those of an earlier run.
    """
    spark = study_files.sparkSession
    study = study_of_files(study_files, tables, params)
    study.run_status.write.mode("overwrite").parquet(f"{out_dir}/run_status")
    study.report.write.mode("overwrite").parquet(f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report").select(*R.REPORT_COLUMNS)
    write_report_csv(R.report_lines(report), f"{out_dir}/report_csv")
    return AnalysisResult(study, report, spark.read.parquet(f"{out_dir}/run_status"), out_dir)


def run_single_study(
    spark: SparkSession,
    price_sheet: str,
    capital_csv: str,
    benchmark: str,
    companies: list[tuple[str, str, float]],
    out_dir: str,
    params: BetaParams = DEFAULT_PARAMS,
) -> AnalysisResult:
    """Run one study from the paths of its two files.

    ``companies`` lists (series, company name, tax rate), the target first;
    series are written as in the sheet's header, names as in the capital file.
    """
    sheet = price_sheet.rsplit("/", 1)[-1]
    roles = ["target"] + ["peer"] * (len(companies) - 1)
    members = [(i, 1, i, role, *company) for i, (role, company) in enumerate(zip(roles, companies), 1)]
    tables = StudyTables.without_quotes(
        spark.createDataFrame([(1, sheet, benchmark)], "study_id long, sheet string, benchmark string"),
        spark.createDataFrame(members, "member_id long, study_id long, ordinal int, role string, series string, company string, tax_rate double"),
    )
    files = study_file(spark, price_sheet, 1, "prices", 1).unionByName(study_file(spark, capital_csv, 1, "capital", 2))
    return run_from_files(files, tables, out_dir, params)


def alternative_settings(params: BetaParams = DEFAULT_PARAMS) -> dict[str, BetaParams]:
    """Named variations of ``params``: other estimators, horizons and sampling rules."""
    return {
        "default": params,
        "moments": params.with_(method="moments"),
        "loose": params.with_(strict=False),
        "recent": params.with_horizons((5, 0.25), (3, 0.25), (1, 0.5)),
        "five_years": params.with_horizons((5, 1.0)),
    }


def compare_settings(study: BetaStudy, settings: dict[str, BetaParams] | None = None) -> DataFrame:
    """The headline of every study under each of ``settings``, and how many of the target's fits are significant.

    Every study has a row per setting; without a beta its values are null and
    its counts 0.

    Returns ``study_id, setting, target_beta, n_peers, peer_mean_beta,
    recommended_beta, premium_pct, n_fits, n_significant``.
    """
    members = study.tables.members.filter(F.col("role") == "target")
    targets = members.groupBy("study_id").agg(F.min_by("series", "ordinal").alias("series"))
    rows = None
    for name, params in (settings or alternative_settings(study.params)).items():
        run = study if params == study.params else study.with_params(params)
        fits = run.fits.join(targets, ["study_id", "series"], "left_semi").groupBy("study_id").agg(
            F.count("beta").alias("n_fits"),
            F.count_if(F.col("beta").isNotNull() & (F.col("p_value") < 0.05)).alias("n_significant"),
        )
        counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_peers", "n_fits", "n_significant")]
        found = (
            study.tables.studies.select("study_id", F.lit(name).alias("setting"))
            .join(C.study_headline(run.targets, run.peer_stats, run.blends, params), "study_id", "left")
            .join(fits, "study_id", "left")
            .select("study_id", "setting", "target_beta", counts[0], "peer_mean_beta", "recommended_beta", "premium_pct", *counts[1:])
        )
        rows = found if rows is None else rows.unionByName(found)
    return rows


def export_report_csv(study: BetaStudy, out_dir: str) -> DataFrame:
    """Write one report CSV per study under ``out_dir`` and return its lines."""
    lines = R.report_lines(study.report)
    spark = study.tables.quotes.sparkSession
    lines.write.mode("overwrite").parquet(f"{out_dir}/lines")
    written = spark.read.parquet(f"{out_dir}/lines")
    write_report_csv(written, f"{out_dir}/csv")
    return written.select("study_id", "line_no", "line")


def restrict_to_studies(tables: StudyTables, study_ids: DataFrame) -> StudyTables:
    """The tables of the studies listed in ``study_ids`` (a ``study_id`` column)."""
    ids = study_ids.select("study_id").distinct()
    studies = tables.studies.join(ids, "study_id", "left_semi")
    sheets = broadcast_bounded(studies.select("sheet"), table_rows(tables.studies))
    quotes = tables.quotes.join(sheets, "sheet", "left_semi")
    return StudyTables(
        quotes,
        studies,
        tables.members.join(ids, "study_id", "left_semi"),
        tables.capital_rows.join(ids, "study_id", "left_semi"),
        tables.sheet_files,
        tables.benchmarks,
    )


def valid_studies(tables: StudyTables, out_dir: str) -> StudyTables:
    """The tables without studies of invalid set-up, whose issues are written to ``invalid_studies``."""
    if tables.benchmarks is None:
        return tables
    checked = D.study_input_validation(
        tables.studies, tables.members, tables.quotes, tables.benchmarks, tables.capital_rows
    )
    path = f"{out_dir}/invalid_studies"
    checked.filter(~F.col("valid")).select("study_id", "issues").write.mode("overwrite").parquet(path)
    invalid = tables.quotes.sparkSession.read.parquet(path)
    if invalid.isEmpty():
        return tables
    return restrict_to_studies(tables, tables.studies.join(invalid, "study_id", "left_anti"))


def upsert_reports(
    tables: StudyTables, table_dir: str, study_ids: DataFrame | None = None, params: BetaParams = DEFAULT_PARAMS
) -> DataFrame:
    """Replace the report rows of ``study_ids`` (default: all studies) in a standing table, in one run.

    See :class:`betaframe.plans.upsert.StudyTable`. Returns the table's contents.
    """
    table = StudyTable(tables.quotes.sparkSession, table_dir, R.REPORT_COLUMNS)
    ids = (study_ids or tables.studies).select("study_id")
    table.upsert(ids, BetaStudy(restrict_to_studies(tables, ids) if study_ids else tables, params).report)
    return table.read()


def run_in_batches(
    tables: StudyTables, out_dir: str, n_batches: int = 4, stop_after: int | None = None, params: BetaParams = DEFAULT_PARAMS
) -> DataFrame:
    """Run all studies in resumable batches and return each study's status.

    Studies are split into ``n_batches`` groups by a hash of their id. For
    each group the unfinished studies are run; their report rows are written
    to a new folder, and only then is every study of the group recorded as
    done, with its status, in the done log. A restart skips the studies in
    the done log. The final report (see :func:`batch_report`) reads only
    folders whose studies are recorded as done, so a stop at any point
    leaves no study missing, doubled or partial. ``stop_after`` ends the run
    after that many groups, as a stop would.
    """
    spark = tables.quotes.sparkSession
    done = StudyTable(spark, f"{out_dir}/done", ["study_id", "status"])
    reports = StudyTable(spark, f"{out_dir}/report", R.REPORT_COLUMNS)
    group = F.pmod(F.xxhash64("study_id"), F.lit(n_batches))
    processed = 0
    for g in range(n_batches):
        if stop_after is not None and processed >= stop_after:
            break
        ids = tables.studies.filter(group == g).select("study_id")
        finished = done.read_keys()
        if finished is not None:
            ids = ids.join(finished, "study_id", "left_anti")
        ids = ids.checkpoint(eager=True)
        if ids.isEmpty():
            continue
        study = BetaStudy(restrict_to_studies(tables, ids), params)
        token = reports.upsert(ids, study.report)
        done.upsert(ids, study.run_status.select("study_id", "status"), token=token)
        processed += 1
    return done.read()


def batch_report(spark, out_dir: str) -> DataFrame:
    """The report rows of every finished study of a batch run."""
    return StudyTable(spark, f"{out_dir}/report", R.REPORT_COLUMNS).read()
