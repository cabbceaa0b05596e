"""The results report of each study and its CSV layout.

Per study: one Target row, one Comparator row per usable peer and one
Recommendation row per blend, ordered by ``ordinal``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaframe.functions.text import shortest_double_text

REPORT_COLUMNS = [
    "study_id",
    "ordinal",
    "name",
    "row_type",
    "beta_10y",
    "beta_5y",
    "beta_3y",
    "weighted_beta",
    "relevered_beta",
    "method",
]

# Header of the report CSV, in column order.
CSV_HEADER = "Company,Type,10Y_Beta,5Y_Beta,3Y_Beta,Weighted_Beta,Relevered_Beta,Regression_Method"


def _null_double() -> F.Column:
    return F.lit(None).cast("double")


def results_report(targets: DataFrame, betas: DataFrame, peers: DataFrame, blends: DataFrame, method: str = "ols") -> DataFrame:
    """Union of target, comparator and recommendation rows per study.

    Recommendation rows carry the blend in the weighted-beta column, an
    upper-cased approach name, method 'Combined' and ordinal 1000 + position.
    A study whose target has no weighted beta yields no rows.
    """
    b = betas.select("study_id", "series", "beta_10y", "beta_5y", "beta_3y", "weighted_beta")
    target_rows = targets.select("study_id", F.col("target_series").alias("series")).join(b, ["study_id", "series"]).select(
        "study_id",
        F.lit(1).alias("ordinal"),
        F.col("series").alias("name"),
        F.lit("Target").alias("row_type"),
        "beta_10y",
        "beta_5y",
        "beta_3y",
        "weighted_beta",
        _null_double().alias("relevered_beta"),
        F.lit(method).alias("method"),
    )
    peer_rows = (
        peers.select("study_id", "series", "ordinal", "relevered_beta")
        .join(targets.select("study_id"), "study_id", "left_semi")
        .join(b, ["study_id", "series"])
        .select(
            "study_id",
            "ordinal",
            F.col("series").alias("name"),
            F.lit("Comparator").alias("row_type"),
            "beta_10y",
            "beta_5y",
            "beta_3y",
            "weighted_beta",
            "relevered_beta",
            F.lit(method).alias("method"),
        )
    )
    blend_rows = blends.select(
        "study_id",
        (F.lit(1000) + F.col("position")).alias("ordinal"),
        F.upper("approach").alias("name"),
        F.lit("Recommendation").alias("row_type"),
        _null_double().alias("beta_10y"),
        _null_double().alias("beta_5y"),
        _null_double().alias("beta_3y"),
        F.col("beta").alias("weighted_beta"),
        _null_double().alias("relevered_beta"),
        F.lit("Combined").alias("method"),
    )
    return target_rows.unionByName(peer_rows).unionByName(blend_rows).select(*REPORT_COLUMNS)


def report_lines(report: DataFrame, null_text: str = "N/A") -> DataFrame:
    """The report as CSV text lines per study, header first.

    Doubles are written with full precision as the shortest text that reads
    back to the same value; NULL becomes ``N/A``. Line numbers follow the
    ordinal, so the lines of a study never depend on partitioning.

    Returns ``study_id, line_no, line``.
    """

    def text(c: str) -> F.Column:
        # Names holding a comma or a quote are quoted as CSV requires.
        v = F.coalesce(F.col(c), F.lit(null_text))
        needs = v.rlike('[",\r\n]')
        return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(v, '"', '""'), F.lit('"'))).otherwise(v)

    # The five numbers go through one lambda, so the formatting expression is
    # built once rather than once per column.
    numbers = F.transform(
        F.array("beta_10y", "beta_5y", "beta_3y", "weighted_beta", "relevered_beta"),
        lambda x: F.coalesce(shortest_double_text(x), F.lit(null_text)),
    )
    body = report.select(
        "study_id",
        "ordinal",
        F.concat_ws(",", text("name"), text("row_type"), numbers, text("method")).alias("line"),
    )
    numbered = body.withColumn("line_no", (F.row_number().over(Window.partitionBy("study_id").orderBy("ordinal", "line")) + 1))
    header = report.select("study_id").distinct().select("study_id", F.lit(1).alias("line_no"), F.lit(CSV_HEADER).alias("line"))
    return header.unionByName(numbered.select("study_id", F.col("line_no").cast("int").alias("line_no"), "line")).select(
        "study_id", F.col("line_no").cast("int").alias("line_no"), "line"
    )
