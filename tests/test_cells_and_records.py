"""Cells, records and dates with unusual text; all of it is made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from betaframe.functions.text import parse_decimal, parse_dmy_date, strip_ws
from betaframe.operators import regression as G
from betaframe.sources.capital import capital_ingest


def test_all_unicode_white_space_is_trimmed(spark):
    df = spark.createDataFrame([(" \tAcme Ltd  ",)], "name string")
    assert df.select(strip_ws(F.col("name"))).first()[0] == "Acme Ltd"


def test_company_with_non_breaking_space_keeps_its_capital_line(spark):
    rows = [(1, 7, 2, "Acme Ltd ", "80%", "20%")]
    lines = spark.createDataFrame(
        rows, "row_id long, study_id long, line_no int, company_text string, ev_text string, dv_text string"
    )
    found = capital_ingest(lines).first()
    assert (found.company, found.equity_ratio, found.debt_to_equity) == ("Acme Ltd", 0.8, 0.25)


def test_signed_years_are_no_dates(spark):
    df = spark.createDataFrame([("5/1/+12015",), ("5/1/-2015",), ("5/1/2015",), ("31/02/2016",)], "d string")
    assert [r[0] for r in df.select(parse_dmy_date(F.col("d"))).collect()] == [None, None, dt.date(2015, 1, 5), None]


def test_plain_and_padded_cells_are_read_alike(spark):
    dates = ["5/1/2015", "05/01/2015", "29/2/2016", "29/2/2015", "0/1/2015", "1/13/2015", "1/1/0000", "1/1/15", "1/1/20155", "1-1-2015", "", None]
    prices = ["18.5", "-3", "+.5", "5.", ".", "1e3", "1e999", "9" * 400, "1d", "NaN", "1,000", "--1", "", None]
    for texts, parse in ((dates, parse_dmy_date), (prices, parse_decimal)):
        df = spark.createDataFrame([(t, None if t is None else f"\u00a0{t} ") for t in texts], "plain string, padded string")
        found = df.select(*(parse(F.col(c)).cast("string") for c in df.columns)).collect()
        assert [r[0] for r in found] == [r[1] for r in found]
        assert sum(r[0] is not None for r in found) == (4 if parse is parse_dmy_date else 5)


def test_threshold_p_value_needs_a_t_statistic(spark):
    pairs = spark.createDataFrame(
        [(1, 10, 0, "S", float(x), 2.0 * x) for x in range(5)],
        "study_id long, horizon int, weekday int, series string, x double, y double",
    )
    moments = pairs.groupBy("study_id", "horizon", "weekday", "series").agg(
        F.count("*").alias("n"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"),
        F.expr("regr_sxx(y, x)").alias("sxx"), F.expr("regr_sxy(y, x)").alias("sxy"), F.expr("regr_syy(y, x)").alias("syy"),
    )
    fit = G.ols_fits(moments, p_mode="threshold").first()
    assert (fit.t_statistic, fit.p_value) == (None, None)
    assert G.ols_fits(moments).first().p_value == 0.0
