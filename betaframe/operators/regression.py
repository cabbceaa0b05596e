"""Regressions of stock returns on benchmark returns, one per sample and stock.

Every estimator is derived from the same grouped moments: count, means and
the centered sums Sxx, Sxy and Syy (x is the benchmark return, y the stock
return). Spark's ``regr_*`` aggregates keep mergeable partial states, so the
work is a partial aggregate per task and a final one per group, however
many observations a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaframe.functions.stats import student_t_two_sided_p, threshold_p
from betaframe.operators.returns import GROUP_KEYS, gathered
from betaframe.params import BetaParams

FIT_COLUMNS = [
    "study_id",
    "horizon",
    "weekday",
    "series",
    "observations",
    "beta",
    "alpha",
    "r_squared",
    "beta_se",
    "t_statistic",
    "p_value",
    "method",
]


def regression_moments(pairs: DataFrame) -> DataFrame:
    """Grouped moments of each regression: n, means and centered sums."""
    y, x = F.col("ret"), F.col("mkt_ret")
    return pairs.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"),
    )


def ols_fits(moments: DataFrame, se_ddof: int = 0, p_mode: str = "student_t") -> DataFrame:
    """Least squares with an intercept.

    ``beta = Sxy/Sxx``, ``alpha = mean(y) - beta*mean(x)``,
    ``r_squared = Sxy^2/(Sxx*Syy)``. The slope's standard error is
    ``sqrt(SSE/(n - se_ddof)/Sxx)`` with ``SSE = max(Syy - Sxy^2/Sxx, 0)``;
    ``se_ddof = 0`` is the divisor-n form (the default) and 2 the
    textbook one. ``t = beta/se``; the p-value is two-sided Student-t with
    n - 2 degrees of freedom (``p_mode='threshold'`` gives 0.0001 when
    |t| > 2, else 0.05). A constant benchmark (Sxx = 0) leaves every
    statistic NULL; a zero standard error with a nonzero slope gives a NULL t
    and p = 0.
    """
    n, sxx, sxy, syy = F.col("n"), F.col("sxx"), F.col("sxy"), F.col("syy")
    ok = sxx > 0
    beta = F.when(ok, sxy / sxx)
    sse = F.greatest(syy - sxy * sxy / sxx, F.lit(0.0))
    dof_se = n - F.lit(se_ddof)
    se = F.when(ok & (dof_se > 0), F.sqrt(sse / dof_se / sxx))
    out = (
        moments.withColumn("beta", beta)
        .withColumn("alpha", F.when(ok, F.col("mean_y") - F.col("beta") * F.col("mean_x")))
        .withColumn("r_squared", F.when(ok, F.try_divide(sxy * sxy, sxx * syy)))
        .withColumn("beta_se", se)
        .withColumn("t_statistic", F.when(F.col("beta_se") > 0, F.col("beta") / F.col("beta_se")))
    )
    if p_mode == "threshold":
        p = threshold_p(F.col("t_statistic"))
    else:
        p = student_t_two_sided_p(F.col("t_statistic"), n - 2)
        # A perfect fit has no t-statistic, and its exact p-value is 0.
        perfect = (F.col("beta_se") == 0) & (F.col("beta") != 0)
        p = F.when(perfect, F.lit(0.0)).otherwise(p)
    out = out.withColumn("p_value", p)
    return out.select(
        *GROUP_KEYS,
        F.col("n").cast("bigint").alias("observations"),
        "beta",
        "alpha",
        "r_squared",
        "beta_se",
        "t_statistic",
        "p_value",
        F.lit("ols").alias("method"),
    )


def moment_fits(moments: DataFrame, p_mode: str = "student_t") -> DataFrame:
    """Beta as sample covariance over sample variance, with a correlation t.

    ``r = Sxy/sqrt(Sxx*Syy)``, ``t = r*sqrt((n-2)/(1-r^2))``, capped at +10
    once ``r^2 >= 0.999`` whatever the slope's sign. There is no standard
    error. Undefined values (Sxx or Syy zero) are NULL.
    """
    n, sxx, sxy, syy = F.col("n"), F.col("sxx"), F.col("sxy"), F.col("syy")
    ok_x = sxx > 0
    ok_xy = ok_x & (syy > 0)
    dof = (n - 1).cast("double")
    r = F.when(ok_xy, sxy / F.sqrt(sxx * syy))
    out = (
        moments.withColumn("beta", F.when(ok_x & (n > 1), (sxy / dof) / (sxx / dof)))
        .withColumn("alpha", F.col("mean_y") - F.col("beta") * F.col("mean_x"))
        .withColumn("_r", r)
        .withColumn("r_squared", F.col("_r") * F.col("_r"))
        .withColumn(
            "t_statistic",
            F.when(F.col("r_squared") >= 0.999, F.lit(10.0)).otherwise(
                F.col("_r") * F.sqrt((n - 2).cast("double") / (F.lit(1.0) - F.col("r_squared")))
            ),
        )
    )
    p = threshold_p(F.col("t_statistic")) if p_mode == "threshold" else student_t_two_sided_p(F.col("t_statistic"), n - 2)
    return out.withColumn("p_value", p).select(
        *GROUP_KEYS,
        F.col("n").cast("bigint").alias("observations"),
        "beta",
        "alpha",
        "r_squared",
        F.lit(None).cast("double").alias("beta_se"),
        "t_statistic",
        "p_value",
        F.lit("moments").alias("method"),
    )


def fit_samples(moments: DataFrame, params: BetaParams) -> DataFrame:
    """The fits of all samples by the estimator and p-values that ``params`` names."""
    if params.method == "moments":
        return moment_fits(moments, params.p_mode)
    if params.method == "ols":
        return ols_fits(moments, params.se_ddof, params.p_mode)
    raise ValueError(f"unknown method {params.method!r}: use 'ols' or 'moments'")


def with_lines(pairs: DataFrame, fits: DataFrame) -> DataFrame:
    """:func:`betaframe.operators.returns.gathered` observations with the ``alpha`` and ``beta`` of their fit.

    The fits come to the observations by study and weekday, so those are not
    shuffled. Groups without a fit have nulls.
    """
    lines = fits.groupBy("study_id", "weekday").agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("horizon", "series"), F.struct("alpha", "beta")))).alias("lines")
    )
    rows = gathered(pairs)
    line = F.try_element_at("lines", F.struct("horizon", "series"))
    return (
        rows.join(lines, ["study_id", "weekday"], "left")
        .select(*[rows[c] for c in rows.columns], line.alias("line"))
        .select(*rows.columns, "line.alpha", "line.beta")
    )


def ols_residuals(pairs: DataFrame, fits: DataFrame) -> DataFrame:
    """Fitted values and residuals of every observation, with the fit's MSE.

    Returns ``study_id, horizon, weekday, series, obs_date, fitted, residual, mse``.
    """
    group = Window.partitionBy(*GROUP_KEYS)
    return (
        with_lines(pairs, fits)
        .select(*GROUP_KEYS, "alpha", "beta", F.inline(F.arrays_zip("dates", "ret", "mkt_ret")).alias("obs_date", "ret", "mkt_ret"))
        .withColumn("fitted", F.col("alpha") + F.col("beta") * F.col("mkt_ret"))
        .withColumn("residual", F.col("ret") - F.col("fitted"))
        .withColumn("mse", F.avg(F.col("residual") * F.col("residual")).over(group))
        .select(*GROUP_KEYS, "obs_date", "fitted", "residual", "mse")
    )


def method_comparison(ols: DataFrame, moments: DataFrame) -> DataFrame:
    """Least-squares and moment estimators side by side per regression group."""
    a = ols.select(*GROUP_KEYS, F.col("beta").alias("b_ols"), F.col("t_statistic").alias("t_ols"), F.col("p_value").alias("p_ols"))
    b = moments.select(
        *GROUP_KEYS, F.col("beta").alias("b_mom"), F.col("t_statistic").alias("t_moments"), F.col("p_value").alias("p_moments")
    )
    sig_ols = F.coalesce(F.col("p_ols") < 0.05, F.lit(False))
    sig_mom = F.coalesce(F.col("p_moments") < 0.05, F.lit(False))
    return a.join(b, GROUP_KEYS).select(
        *GROUP_KEYS,
        (F.col("b_ols") - F.col("b_mom")).alias("beta_diff"),
        "t_ols",
        "t_moments",
        F.when(F.col("t_moments") != 0, F.col("t_ols") / F.col("t_moments")).alias("t_ratio"),
        "p_ols",
        "p_moments",
        (sig_ols != sig_mom).alias("significance_differs"),
    )


def student_t_p_values(stats: DataFrame, t_col: str = "t_statistic", dof_col: str = "dof") -> DataFrame:
    """Two-sided Student-t p-values for distinct (t, dof) pairs of any table."""
    pairs = stats.select(F.col(t_col).cast("double").alias("t_statistic"), F.col(dof_col).cast("bigint").alias("dof")).distinct()
    return pairs.withColumn("p_value", student_t_two_sided_p(F.col("t_statistic"), F.col("dof")))


def exact_p_available(spark) -> bool:
    """Whether the JVM can reach the Commons Math incomplete beta function."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.commons.math3.special.Beta")
        return True
    except Exception:
        return False
