"""Capital-structure lines: trimming, percent parsing, leverage and rejections."""

from betaframe.sources import capital as K

# Made-up capital lines covering each parsing rule.
LINES = [
    (1, 0, 2, None, "", ""),
    (2, 0, 3, "Acme ", "80.00%", "20.00%"),
    (3, 0, 4, "Bare", "50", "50"),
    (4, 0, 5, "NoEquity", "0%", "100%"),
    (5, 0, 6, "Broken", "abc", "10%"),
    (6, 0, 7, "Short", "90%", ""),
    (7, 0, 8, "\tComma", "80,5%", "19,5%"),
    (8, 0, 9, "Bare", "40%", "60%"),
]
SCHEMA = "row_id bigint, study_id bigint, line_no int, company_text string, ev_text string, dv_text string"


def test_capital_ingest(spark):
    rows = {r.company: r for r in K.capital_ingest(spark.createDataFrame(LINES, SCHEMA)).collect()}
    assert set(rows) == {"Acme", "Bare", "NoEquity"}
    assert abs(rows["Acme"].debt_to_equity - 0.25) < 1e-15
    assert abs(rows["Bare"].debt_to_equity - 1.5) < 1e-15
    assert rows["NoEquity"].debt_to_equity == 0.0


def test_rejected_capital_lines(spark):
    got = {r.row_id: r.reason for r in K.rejected_capital_lines(spark.createDataFrame(LINES, SCHEMA)).collect()}
    assert got == {1: "blank_name", 3: "superseded", 5: "bad_equity", 6: "bad_debt", 7: "bad_equity"}
