-- Peers unlevered and relevered to the target, their statistics, the blends and the report.
priced AS (
  SELECT m.*, b.weighted_beta, c.debt_to_equity
  FROM members m
  JOIN company_weighted b ON b.study_id = m.study_id AND b.series = m.series AND b.weighted_beta IS NOT NULL
  JOIN capital c ON c.study_id = m.study_id AND c.company = m.company
),
target_cap AS (
  SELECT study_id, arg_min(tax_rate, ordinal) AS target_tax, arg_min(debt_to_equity, ordinal) AS target_de
  FROM priced WHERE role = 'target' GROUP BY study_id
),
peers AS (
  SELECT p.study_id, p.ordinal, p.company, p.series, p.tax_rate, p.debt_to_equity, p.weighted_beta AS original_beta,
    p.weighted_beta / (1 + (1 - p.tax_rate) * p.debt_to_equity) AS asset_beta,
    p.weighted_beta / (1 + (1 - p.tax_rate) * p.debt_to_equity) * (1 + (1 - t.target_tax) * t.target_de) AS relevered_beta
  FROM priced p JOIN target_cap t ON t.study_id = p.study_id
  WHERE p.role = 'peer'
),
peer_stats AS (
  SELECT study_id, count(*) AS n_peers, avg(asset_beta) AS mean_asset_beta, avg(relevered_beta) AS mean_relevered_beta,
    median(relevered_beta) AS median_relevered_beta, stddev_pop(relevered_beta) AS std_relevered_beta
  FROM peers GROUP BY study_id
),
targets AS (
  SELECT m.study_id, m.series AS target_series, b.weighted_beta AS own
  FROM members m JOIN company_weighted b ON b.study_id = m.study_id AND b.series = m.series
  WHERE m.role = 'target' AND b.weighted_beta IS NOT NULL
),
blend_weights AS (
  SELECT * FROM (VALUES ('target_specific', 1.0, 0.0, 1), ('pure_industry_mean', 0.0, 1.0, 2),
                        ('blended_70_30', 0.7, 0.3, 3), ('blended_60_40', 0.6, 0.4, 4),
                        ('blended_80_20', 0.8, 0.2, 5)) w(approach, w, pw, position)
),
blends AS (
  SELECT t.study_id, b.approach, CAST(b.w AS DOUBLE) AS target_weight,
    CASE WHEN b.w = 1 THEN t.own ELSE CAST(b.w AS DOUBLE) * t.own + CAST(b.pw AS DOUBLE) * s.mean_relevered_beta END AS beta,
    b.position, t.own
  FROM targets t LEFT JOIN peer_stats s ON s.study_id = t.study_id CROSS JOIN blend_weights b
),
report AS (
  SELECT t.study_id, 1 AS ordinal, t.target_series AS name, 'Target' AS row_type,
    b.beta_10y, b.beta_5y, b.beta_3y, b.weighted_beta, CAST(NULL AS DOUBLE) AS relevered_beta, 'ols' AS method
  FROM targets t JOIN company_weighted b ON b.study_id = t.study_id AND b.series = t.target_series
  UNION ALL
  SELECT p.study_id, p.ordinal, p.series, 'Comparator', b.beta_10y, b.beta_5y, b.beta_3y, b.weighted_beta, p.relevered_beta, 'ols'
  FROM peers p JOIN company_weighted b ON b.study_id = p.study_id AND b.series = p.series
  WHERE p.study_id IN (SELECT study_id FROM targets)
  UNION ALL
  SELECT study_id, 1000 + position, upper(approach), 'Recommendation', NULL, NULL, NULL, beta, NULL, 'Combined'
  FROM blends
)
