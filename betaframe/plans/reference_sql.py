"""Reference SQL of the study results, for checking the Spark jobs.

The SQL is written for DuckDB over the raw tables registered as views under
their own names. It follows a different route from the Spark plans where it
can (an ASOF join for the carried-forward panel, two self-joins for the
returns, a closed-form series for the Student-t p-values), so agreement of
the two is a real check. The building blocks are ``.sql`` files of common
table expressions that sit beside the operators they mirror.
"""

from __future__ import annotations

from importlib import resources

# Fragments in dependency order: package, file.
FRAGMENTS = (
    ("betaframe.sources", "quote_cells.sql"),
    ("betaframe.sources", "capital_lines.sql"),
    ("betaframe.operators", "panel.sql"),
    ("betaframe.operators", "samples.sql"),
    ("betaframe.operators", "returns.sql"),
    ("betaframe.operators", "regression.sql"),
    ("betaframe.operators", "betas.sql"),
    ("betaframe.operators", "comparables.sql"),
)

# The final SELECT of each result over the common table expressions.
FINAL_SELECTS = {
    "series_layout": "SELECT study_id, series, col_idx, n_columns, found FROM layout",
    "quote_ingest": "SELECT study_id, series, obs_date, price, is_benchmark FROM clean",
    "rejected_quotes": "SELECT quote_id, study_id, series, row_no, date_text, price_text, reason FROM rejected",
    "capital_ingest": "SELECT study_id, company, equity_ratio, debt_ratio, debt_to_equity FROM capital",
    "rejected_capital_lines": """
        SELECT row_id, study_id, line_no, company_text, ev_text, dv_text, coalesce(reason, 'superseded') AS reason
        FROM cap_reasoned r
        WHERE reason IS NOT NULL
           OR line_no < (SELECT max(line_no) FROM cap_reasoned v
                         WHERE v.reason IS NULL AND v.study_id = r.study_id AND v.company = r.company)""",
    "leverage_profile": """
        SELECT m.member_id, m.study_id, m.role, m.series, m.company, m.tax_rate, c.equity_ratio, c.debt_ratio,
               c.debt_to_equity, 1 + (1 - m.tax_rate) * c.debt_to_equity AS relever_factor
        FROM members m LEFT JOIN capital c ON c.study_id = m.study_id AND c.company = m.company""",
    "short_series": "SELECT study_id, series, is_benchmark, n_rows, kept FROM shorts",
    "coverage_dates": "SELECT study_id, obs_date, n_stocks_priced, has_benchmark, kept FROM coverage_kept",
    "study_panel": "SELECT study_id, series, obs_date, price, is_filled FROM panel",
    "panel_profile": """
        SELECT p.study_id, p.series, s.n_rows AS n_observed, d.n_dates, d.first_date, d.last_date,
               count(*) FILTER (WHERE p.is_filled) AS n_filled
        FROM panel p
        JOIN (SELECT study_id, count(DISTINCT obs_date) AS n_dates, min(obs_date) AS first_date, max(obs_date) AS last_date
              FROM panel GROUP BY study_id) d ON d.study_id = p.study_id
        LEFT JOIN shorts s ON s.study_id = p.study_id AND s.series = p.series
        GROUP BY p.study_id, p.series, s.n_rows, d.n_dates, d.first_date, d.last_date""",
    "horizon_windows": """
        SELECT e.study_id, h.horizon, e.end_date, CAST(e.end_date - to_years(h.horizon) AS DATE) AS start_date,
               min(d.obs_date) AS first_date, count(*) AS n_dates,
               (SELECT min(obs_date) FROM panel_dates f WHERE f.study_id = e.study_id)
                 > CAST(e.end_date - to_years(h.horizon) AS DATE) AS short
        FROM ends e CROSS JOIN horizons h
        JOIN panel_dates d ON d.study_id = e.study_id AND d.obs_date >= CAST(e.end_date - to_years(h.horizon) AS DATE)
        GROUP BY e.study_id, h.horizon, e.end_date""",
    "weekday_samples": "SELECT study_id, horizon, weekday, obs_date, position FROM samples",
    "weekly_returns": "SELECT study_id, horizon, weekday, series, obs_date, ret, span_days FROM weekly_returns",
    "return_date_filters": "SELECT study_id, horizon, weekday, obs_date, drop_reason FROM verdicts",
    "min_obs_samples": "SELECT study_id, horizon, weekday, n_dates, kept FROM min_obs",
    "beta_pairs": "SELECT study_id, horizon, weekday, series, obs_date, ret, mkt_ret, span_days FROM pairs",
    "return_span_profile": """
        SELECT study_id, horizon, weekday, count(*) AS n_dates, count(*) FILTER (WHERE span_days = 7) AS n_span_7,
               count(*) FILTER (WHERE span_days <> 7) AS n_span_other, max(span_days) AS max_span_days
        FROM (SELECT DISTINCT study_id, horizon, weekday, obs_date, span_days FROM pairs) d
        GROUP BY study_id, horizon, weekday""",
    "beta_fits": "SELECT * FROM fits",
    "study_fits": "SELECT * FROM fits",
    "beta_fits_threshold_p": """
        SELECT study_id, horizon, weekday, series, t_statistic,
               CASE WHEN t_statistic IS NULL THEN NULL WHEN abs(t_statistic) > 2 THEN 0.0001 ELSE 0.05 END AS p_value
        FROM fits""",
    "horizon_betas": "SELECT study_id, series, horizon, beta, n_weekdays FROM horizon_betas",
    "study_company_betas": "SELECT study_id, series, beta_10y, beta_5y, beta_3y, weighted_beta FROM company_weighted",
    "beta_horizon_drift": """
        SELECT study_id, series, beta_10y, beta_5y, beta_3y, beta_3y - beta_10y AS drift_3y_10y, beta_3y - beta_5y AS drift_3y_5y
        FROM company_weighted WHERE beta_3y IS NOT NULL""",
    "asset_betas_all": """
        SELECT member_id, study_id, role, series, weighted_beta, debt_to_equity, tax_rate,
               weighted_beta / (1 + (1 - tax_rate) * debt_to_equity) AS asset_beta
        FROM priced""",
    "study_peers": "SELECT * FROM peers",
    "study_peer_stats": "SELECT * FROM peer_stats",
    "study_blends": """
        SELECT study_id, approach, target_weight, beta,
               CASE WHEN own <> 0 THEN (beta / own - 1) * 100 END AS premium_pct,
               approach = 'blended_70_30' AS is_recommended
        FROM blends""",
    "study_headline": """
        SELECT t.study_id, t.target_series, t.own AS target_beta, coalesce(s.n_peers, 0) AS n_peers,
               s.mean_relevered_beta AS peer_mean_beta, b.beta AS recommended_beta,
               CASE WHEN t.own <> 0 THEN (b.beta / t.own - 1) * 100 END AS premium_pct
        FROM targets t LEFT JOIN peer_stats s ON s.study_id = t.study_id
        JOIN blends b ON b.study_id = t.study_id AND b.approach = 'blended_70_30'""",
    "study_beta_report": "SELECT * FROM report",
}


def _fragment(package: str, name: str) -> str:
    text = resources.files(package).joinpath(name).read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB query that states what result ``name`` returns."""
    ctes = ",\n".join(_fragment(p, f) for p, f in FRAGMENTS)
    return f"WITH {ctes}\n{FINAL_SELECTS[name]}"


def reference_queries() -> dict[str, str]:
    """Reference SQL of every result that has one."""
    return {name: reference_sql(name) for name in FINAL_SELECTS}
