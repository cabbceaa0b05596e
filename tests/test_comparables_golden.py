"""A worked peer analysis: weighted betas, relevered betas, statistics and blends."""

import pytest
from pyspark.sql import functions as F

from betaframe.operators import betas as B
from betaframe.operators import comparables as C
from betaframe.operators import report as R
from betaframe.sources import capital as K
from tests.compare import close

# Target T and peers P1..P8: E/V, D/V, tax rate, 10-, 5- and 3-year betas.
COMPANIES = [
    ("T", "83.72%", "16.28%", 0.30, 0.8774460920803984, 0.9440715808927003, 0.8856422163290372),
    ("P1", "87.85%", "12.15%", 0.30, 1.1141568271945874, 1.0709598828324807, 1.0593700966737543),
    ("P2", "91.36%", "8.64%", 0.30, 0.9521970444883034, 1.2780331125639468, 1.3335778193458687),
    ("P3", "51.46%", "48.54%", 0.25, 1.3735542413650697, 1.4204153085095168, 1.3861982386179748),
    ("P4", "99.97%", "0.03%", 0.25, 0.6916115064982338, 0.7635045291681808, 0.7977376095010256),
    ("P5", "64.03%", "35.97%", 0.30, 1.869319649536033, 1.5184893647860476, 1.491043819105262),
    ("P6", "56.97%", "43.03%", 0.30, 1.6047611519482463, 2.1032083701192184, 2.4750651255971503),
    ("P7", "99.98%", "0.02%", 0.30, 0.6712807398558577, 0.7316826191468733, 0.6012574282003238),
    ("P8", "84.36%", "15.64%", 0.27, 1.7612527726638718, 1.6487915407597253, 1.7156062865670834),
]
WEIGHTED = [0.8982005264077932, 1.0759642258436442, 1.224346448935997, 1.3915915067776339, 0.7626478136671164,
            1.5924741631331512, 2.1645249433154414, 0.6513695538508446, 1.710314221639441]
RELEVERED = [None, 1.1145247073401297, 1.304638375452844, 0.9259552460097197, 0.8662647720787374,
             1.2985885945728552, 1.6086438227598416, 0.7399306279301281, 1.7114913168122976]
BLENDS = {
    "target_specific": 0.8982005264077932,
    "pure_industry_mean": 1.196254682869569,
    "blended_70_30": 0.9876167733463259,
    "blended_60_40": 1.0174221889925037,
    "blended_80_20": 0.9578113577001485,
}


@pytest.fixture(scope="module")
def golden(spark):
    members = spark.createDataFrame(
        [(i, 0, i + 1, "target" if i == 0 else "peer", f"{c[0]} Equity", f"{c[0]} Company", c[3]) for i, c in enumerate(COMPANIES)],
        "member_id bigint, study_id bigint, ordinal int, role string, series string, company string, tax_rate double",
    )
    # One weekday fit per horizon carries each horizon beta.
    fits = spark.createDataFrame(
        [(0, h, 0, f"{c[0]} Equity", b) for c in COMPANIES for h, b in zip((10, 5, 3), c[4:7])],
        "study_id bigint, horizon int, weekday int, series string, beta double",
    )
    # A blank first line, as capital files often start.
    rows = [(100, 0, 2, "", "", "")] + [
        (i, 0, i + 3, f" {c[0]} Company " if i == 0 else f"{c[0]} Company", c[1], c[2]) for i, c in enumerate(COMPANIES)
    ]
    capital_rows = spark.createDataFrame(rows, "row_id bigint, study_id bigint, line_no int, company_text string, ev_text string, dv_text string")
    betas = B.company_betas(fits)
    capital = K.capital_ingest(capital_rows)
    peers = C.study_peers(members, betas, capital)
    stats = C.peer_stats(peers)
    targets = C.target_betas(members, betas)
    blends = C.study_blends(targets, stats)
    return dict(members=members, betas=betas, capital=capital, peers=peers, stats=stats, targets=targets, blends=blends)


def test_weighted_betas(golden):
    got = {r.series: r.weighted_beta for r in golden["betas"].collect()}
    for c, w in zip(COMPANIES, WEIGHTED):
        assert close(got[f"{c[0]} Equity"], w, rel=1e-12)


def test_relevered_betas(golden):
    got = {r.series: r.relevered_beta for r in golden["peers"].collect()}
    assert len(got) == 8
    for c, want in zip(COMPANIES[1:], RELEVERED[1:]):
        assert close(got[f"{c[0]} Equity"], want, rel=1e-12)


def test_peer_stats(golden):
    s = golden["stats"].collect()[0]
    assert s.n_peers == 8
    assert close(s.mean_asset_beta, 1.0529294971386554, rel=1e-12)
    assert close(s.mean_relevered_beta, 1.196254682869569, rel=1e-12)
    assert close(s.median_relevered_beta, 1.2065566509564924, rel=1e-12)
    assert close(s.std_relevered_beta, 0.3268446505538723, rel=1e-12)


def test_blends_and_premium(golden):
    rows = {r.approach: r for r in golden["blends"].collect()}
    for name, want in BLENDS.items():
        assert close(rows[name].beta, want, rel=1e-12)
    assert close(rows["pure_industry_mean"].premium_pct, 33.183476, rel=1e-7)
    assert [n for n, r in rows.items() if r.is_recommended] == ["blended_70_30"]


def test_histogram_counts(golden):
    hist = C.peer_histogram(golden["peers"]).orderBy("bin").collect()
    assert [r.n for r in hist] == [2, 1, 1, 2, 0, 2]
    assert close(hist[0].lower, min(RELEVERED[1:]), rel=1e-12)


def test_report_rows(golden):
    report = R.results_report(golden["targets"], golden["betas"], golden["peers"], golden["blends"]).orderBy("ordinal").collect()
    assert [r.row_type for r in report] == ["Target"] + ["Comparator"] * 8 + ["Recommendation"] * 5
    assert report[0].name == "T Equity" and report[0].relevered_beta is None
    assert [r.name for r in report[-5:]] == [n.upper() for n in BLENDS]
    assert close(report[-3].weighted_beta, 0.9876167733463259, rel=1e-12)


def test_missing_peer_mean_keeps_target_beta(spark, golden):
    no_peers = golden["stats"].filter(F.lit(False))
    rows = {r.approach: r.beta for r in C.study_blends(golden["targets"], no_peers).collect()}
    assert close(rows["target_specific"], 0.8982005264077932, rel=1e-12)
    assert rows["blended_70_30"] is None


def test_relevering_at_own_leverage_undoes_unlevering(golden):
    a = golden["peers"].select("series", "asset_beta", "tax_rate", "debt_to_equity", "original_beta").collect()
    for r in a:
        assert close(r.asset_beta * (1 + (1 - r.tax_rate) * r.debt_to_equity), r.original_beta, rel=1e-12)
