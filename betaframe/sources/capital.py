"""Capital-structure lines: equity and debt shares of firm value per company.

Each study's capital file has a header ``,E/V,D/V`` and one line per
company; the lines arrive as rows of ``capital_rows``. Names are trimmed of
white space (tabs included); shares are percent text such as ``83.72%``, and
a bare number also means percent. When a company is stated on several valid
lines the last one wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaframe.functions.text import parse_percent, strip_ws


def classify_capital_lines(capital_rows: DataFrame) -> DataFrame:
    """Parse every line and name the first rule it fails, if any.

    Adds ``company``, ``equity_ratio``, ``debt_ratio``, ``reason`` (NULL for
    a usable line; 'superseded' is decided by :func:`capital_ingest`).
    """
    company = strip_ws(F.col("company_text"))
    out = (
        capital_rows.withColumn("company", company)
        .withColumn("equity_ratio", parse_percent(F.col("ev_text")))
        .withColumn("debt_ratio", parse_percent(F.col("dv_text")))
    )
    reason = (
        F.when(F.col("company").isNull() | (F.col("company") == ""), F.lit("blank_name"))
        .when(F.col("equity_ratio").isNull(), F.lit("bad_equity"))
        .when(F.col("debt_ratio").isNull(), F.lit("bad_debt"))
    )
    return out.withColumn("reason", reason)


def _latest_valid(classified: DataFrame) -> DataFrame:
    """Valid lines ranked within (study, company), the last line first."""
    order = Window.partitionBy("study_id", "company").orderBy(F.col("line_no").desc(), F.col("row_id").desc())
    return classified.filter(F.col("reason").isNull()).withColumn("rank", F.row_number().over(order))


def capital_ingest(capital_rows: DataFrame) -> DataFrame:
    """Equity and debt shares and debt-to-equity per study and company.

    ``debt_to_equity = debt_ratio / equity_ratio`` when the equity share is
    positive, else 0. The shares need not sum to 1.

    Returns ``study_id, company, equity_ratio, debt_ratio, debt_to_equity``.
    """
    latest = _latest_valid(classify_capital_lines(capital_rows)).filter(F.col("rank") == 1)
    de = F.when(F.col("equity_ratio") > 0, F.col("debt_ratio") / F.col("equity_ratio")).otherwise(F.lit(0.0))
    return latest.select("study_id", "company", "equity_ratio", "debt_ratio", de.alias("debt_to_equity"))


def rejected_capital_lines(capital_rows: DataFrame) -> DataFrame:
    """Capital lines that cannot be used, with the first reason that applies.

    Returns ``row_id, study_id, line_no, company_text, ev_text, dv_text, reason``.
    """
    classified = classify_capital_lines(capital_rows)
    cols = ["row_id", "study_id", "line_no", "company_text", "ev_text", "dv_text", "reason"]
    bad = classified.filter(F.col("reason").isNotNull()).select(*cols)
    superseded = (
        _latest_valid(classified).filter(F.col("rank") > 1).withColumn("reason", F.lit("superseded")).select(*cols)
    )
    return bad.unionByName(superseded)


def capital_restatements(capital_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Companies stated more than once in a study, and lines naming no member.

    Returns ``study_id, company, n_lines, first_line, last_line, shares_differ, is_member``.
    """
    valid = classify_capital_lines(capital_rows).filter(F.col("reason").isNull())
    names = members.select("study_id", F.col("company")).distinct().withColumn("is_member", F.lit(True))
    return (
        valid.groupBy("study_id", "company")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            (F.count_distinct("equity_ratio", "debt_ratio") > 1).alias("shares_differ"),
        )
        .join(names, ["study_id", "company"], "left")
        .withColumn("is_member", F.coalesce("is_member", F.lit(False)))
        .filter((F.col("n_lines") > 1) | ~F.col("is_member"))
    )
