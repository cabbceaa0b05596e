"""The complete beta study as one lazily built plan over many studies.

:class:`BetaStudy` wires the operators together. Each intermediate relation
is built once on first use and shared by everything downstream, so one
Spark plan serves every result that needs it. Every relation carries
``study_id`` in its keys: thousands of studies run in the same job, each with
the rules of a single study.

The relations that many results share (clean prices, the panel, its
histories, the moments and the fits) are written as Parquet under a fresh folder of the session's checkpoint
folder when first built (``materialize=True``, the default). That keeps
every later plan small instead of repeating the whole upstream plan in each
branch that uses it, and it cuts the lineage, so a lost executor costs a
re-read rather than a recomputation from the raw quotes.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betaframe.functions.joins import MAX_BROADCAST_ROWS, broadcast_bounded, deal_out, table_rows
from betaframe.operators import betas as B
from betaframe.operators import comparables as C
from betaframe.operators import panel as P
from betaframe.operators import regression as G
from betaframe.operators import report as R
from betaframe.operators import returns as T
from betaframe.operators import sampling as S
from betaframe.params import DEFAULT_PARAMS, BetaParams
from betaframe.plans.session import run_folder
from betaframe.sources import capital as K
from betaframe.sources import quotes as Q
from betaframe.sources.tables import StudyTables


class BetaStudy:
    """All relations of a beta study run over a set of studies."""

    def __init__(
        self,
        tables: StudyTables,
        params: BetaParams = DEFAULT_PARAMS,
        materialize: bool = True,
        prices: DataFrame | None = None,
        capital: DataFrame | None = None,
    ):
        """``prices`` (``study_id, series, obs_date, price, is_benchmark``) and
        ``capital`` (as made by :func:`betaframe.sources.capital.capital_ingest`)
        replace the ingestion of quotes and capital lines when the inputs come
        already typed; the price bounds and start date still apply.
        """
        self.tables = tables
        self.params = params
        self.materialize = materialize
        self._prices = prices
        self._capital = capital
        self._scratch: str | None = None
        self._cached: list[DataFrame] = []

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet under this run's scratch folder and read it back."""
        if not self.materialize:
            return df
        if self._scratch is None:
            self._scratch = run_folder(df.sparkSession, "study")
        path = f"{self._scratch}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    def _cache(self, df: DataFrame) -> DataFrame:
        """Keep a small relation that many plans share in executor memory.

        These relations hold a few rows per study, sample or date; a lost
        block is recomputed from the materialized relations they derive from.
        """
        if not self.materialize:
            return df
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        df.count()
        self._cached.append(df)
        return df

    def release(self) -> None:
        """Drop the relations this study keeps in memory."""
        for df in self._cached:
            df.unpersist()
        self._cached = []

    def with_params(self, params: BetaParams) -> "BetaStudy":
        """The same prices and panels under other horizons, cadence, return or fit rules.

        Relations that these rules leave alone are shared, not built again.
        """
        other = BetaStudy(self.tables, params, self.materialize)
        shared = ["clean", "capital", "shorts", "calendar", "steps", "coverage", "starts", "histories", "counts"]
        fit_rules = {"method": params.method, "p_mode": params.p_mode, "se_ddof": params.se_ddof}
        if self.params.with_(**fit_rules) == params:
            shared += ["samples", "returns", "verdicts", "moments"]
        for name in shared:
            setattr(other, name, getattr(self, name))
        return other

    # Ingestion -----------------------------------------------------------

    @cached_property
    def universe(self) -> DataFrame:
        return Q.study_universe(self.tables.studies, self.tables.members)

    @cached_property
    def layout(self) -> DataFrame:
        t = self.tables
        return Q.series_layout(t.quotes, t.studies, t.members)

    @cached_property
    def classified(self) -> DataFrame:
        t = self.tables
        return Q.classify_cells(Q.in_force_cells(t.quotes, t.studies, t.members), self.params)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean prices: ``study_id, series, obs_date, price, is_benchmark, row_no, first_row_no, next_date``."""
        if self._prices is not None:
            clean = Q.typed_prices(self._prices, self.params)
        else:
            clean = Q.clean_prices(self.classified, table_rows(self.tables.quotes))
        clean = P.with_next_dates(clean)
        # In order, rows repeat most of the row before: files and later shuffles take far less room.
        return self._keep(clean.sortWithinPartitions("study_id", "series", "obs_date") if self.materialize else clean, "clean")

    @cached_property
    def rejected(self) -> DataFrame:
        return Q.rejected_quotes(self.classified, self.clean)

    @cached_property
    def capital(self) -> DataFrame:
        if self._capital is not None:
            return self._capital
        return self._cache(K.capital_ingest(self.tables.capital_rows))

    # Panel ---------------------------------------------------------------

    @cached_property
    def shorts(self) -> DataFrame:
        """As :func:`betaframe.operators.panel.short_series`, with each series' ``first_date``."""
        return self._cache(P.short_series(self.clean, self.params, F.min("obs_date").alias("first_date")))

    @cached_property
    def kept(self) -> DataFrame:
        t = self.tables
        return P.kept_prices(self.clean, broadcast_bounded(self.shorts, table_rows(t.members, t.studies)))

    @cached_property
    def calendar(self) -> DataFrame:
        return self._cache(P.study_calendar(self.kept))

    @cached_property
    def steps(self) -> DataFrame:
        """Not written: the panel follows from it without another shuffle.

        Where the calendars are too large to be broadcast, prices go to their study's.
        """
        prices, calendar = self.kept, self.calendar
        if self.materialize and table_rows(calendar) > MAX_BROADCAST_ROWS:
            # Both sides alike: a join keeps the number of tasks of one of them.
            rows = table_rows(self.clean)
            prices, calendar = deal_out(prices, rows, "study_id"), deal_out(calendar, rows, "study_id")
        return P.price_steps(prices, calendar)

    @cached_property
    def coverage(self) -> DataFrame:
        firsts = self.shorts.filter("kept").select("study_id", "series", F.col("first_date").alias("obs_date"), "is_benchmark")
        return self._cache(P.coverage_dates(firsts, self.calendar, self.params))

    @cached_property
    def starts(self) -> DataFrame:
        """First kept position per study, broadcast to the price steps it cuts.

        It has at most one row per study, so the steps are never shuffled on
        ``study_id`` to meet it.
        """
        return broadcast_bounded(P.panel_start(self.coverage), table_rows(self.tables.studies))

    @cached_property
    def panel(self) -> DataFrame:
        """``study_id, series, obs_date, price, is_filled, is_benchmark``."""
        return self._keep(self._aligned, "panel")

    @cached_property
    def _aligned(self) -> DataFrame:
        return P.study_panel(self.steps, self.calendar, self.starts)

    @cached_property
    def histories(self) -> DataFrame:
        """The panel as :func:`betaframe.operators.returns.weekday_histories`, from which all returns follow.

        Each sampling rule and each use of the returns sends these arrays, not the panel's rows.
        """
        rows = table_rows(self.clean) if self.materialize else None
        return self._keep(T.weekday_histories(self._aligned, rows), "histories")

    @cached_property
    def dates(self) -> DataFrame:
        return S.panel_dates(self.coverage)

    @cached_property
    def counts(self) -> DataFrame:
        """At most one row per study, broadcast to the dates it judges."""
        return broadcast_bounded(self._cache(T.panel_series_counts(self.shorts, self.starts)), table_rows(self.tables.studies))

    # Samples and returns -------------------------------------------------

    @cached_property
    def windows(self) -> DataFrame:
        return S.window_dates(self.dates, self.params)

    @cached_property
    def samples(self) -> DataFrame:
        return self._cache(S.weekday_samples(self.windows, self.params))

    @cached_property
    def returns(self) -> DataFrame:
        """Not written: three times the panel's rows, and cheaper to derive from the histories than to shuffle again."""
        return T.weekly_returns(self.histories, self.samples)

    @cached_property
    def verdicts(self) -> DataFrame:
        return self._cache(T.date_verdicts(self.returns, self.counts, self.params))

    @cached_property
    def samples_kept(self) -> DataFrame:
        return T.min_obs_samples(self.verdicts, self.params)

    @cached_property
    def pairs(self) -> DataFrame:
        return T.beta_pairs(self.returns, T.usable_dates(self.verdicts, self.samples_kept))

    # Regressions ---------------------------------------------------------

    @cached_property
    def moments(self) -> DataFrame:
        """One row per regression, from which every estimator follows without meeting the prices again."""
        return self._keep(G.regression_moments(self.pairs), "moments")

    @cached_property
    def fits(self) -> DataFrame:
        return self._keep(G.fit_samples(self.moments, self.params), "fits")

    @cached_property
    def betas(self) -> DataFrame:
        return self._cache(B.company_betas(self.fits, self.params))

    # Comparables ---------------------------------------------------------

    @cached_property
    def targets(self) -> DataFrame:
        return self._cache(C.target_betas(self.tables.members, self.betas))

    @cached_property
    def peers(self) -> DataFrame:
        return self._cache(C.study_peers(self.tables.members, self.betas, self.capital))

    @cached_property
    def peer_stats(self) -> DataFrame:
        return C.peer_stats(self.peers)

    @cached_property
    def blends(self) -> DataFrame:
        return C.study_blends(self.targets, self.peer_stats, self.params)

    @cached_property
    def report(self) -> DataFrame:
        return R.results_report(self.targets, self.betas, self.peers, self.blends, self.params.method)

    @cached_property
    def run_status(self) -> DataFrame:
        """One status row per study: 'no_benchmark', 'no_target_beta', 'no_peers' or 'ok'."""
        studies = self.tables.studies.select("study_id", "benchmark")
        bench_ok = (
            self.shorts.filter(F.col("is_benchmark") & F.col("kept")).select("study_id").distinct().withColumn("bench_ok", F.lit(True))
        )
        n_stocks = self.counts.select("study_id", "n_stocks")
        n_fits = self.fits.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_fits"))
        n_peers = self.peers.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_peers"))
        has_target = self.targets.select("study_id").withColumn("target_ok", F.lit(True))
        out = (
            studies.join(bench_ok, "study_id", "left")
            .join(has_target, "study_id", "left")
            .join(n_stocks, "study_id", "left")
            .join(n_fits, "study_id", "left")
            .join(n_peers, "study_id", "left")
        )
        status = (
            F.when(F.col("bench_ok").isNull(), F.lit("no_benchmark"))
            .when(F.col("target_ok").isNull(), F.lit("no_target_beta"))
            .when(F.coalesce("n_peers", F.lit(0)) == 0, F.lit("no_peers"))
            .otherwise(F.lit("ok"))
        )
        return out.select(
            "study_id",
            status.alias("status"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_stocks", "n_fits", "n_peers")],
        )
