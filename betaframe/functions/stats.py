"""Statistical column expressions used by the regression jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided Student-t p-value P(|T| > |t|) with ``dof`` degrees of freedom.

    With nu = dof the tail probability is the regularized incomplete beta
    function I_z(nu/2, 1/2) at z = nu / (nu + t^2). Spark ships Apache Commons
    Math, so the function is evaluated in the JVM through reflection. NULL in
    gives NULL out, as does dof < 1.
    """
    nu = dof.cast("double")
    tt = t.cast("double")
    z = nu / (nu + tt * tt)
    p = F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        z,
        nu / F.lit(2.0),
        F.lit(0.5),
    ).try_cast("double")
    return F.when(t.isNotNull() & dof.isNotNull() & (dof >= 1), p)


def threshold_p(t: Column) -> Column:
    """Coarse p-value: 0.0001 when |t| > 2, else 0.05; NULL for a NULL t."""
    return F.when(t.isNull(), F.lit(None).cast("double")).when(F.abs(t) > 2, F.lit(0.0001)).otherwise(F.lit(0.05))
