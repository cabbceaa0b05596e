-- Horizon betas (mean over weekdays) and the weighted beta.
horizon_betas AS (
  SELECT study_id, series, horizon, avg(beta) AS beta, count(*) AS n_weekdays
  FROM fits WHERE beta IS NOT NULL GROUP BY study_id, series, horizon
),
company_betas AS (
  SELECT f.study_id, f.series,
    max(h.beta) FILTER (WHERE h.horizon = 10) AS beta_10y,
    max(h.beta) FILTER (WHERE h.horizon = 5) AS beta_5y,
    max(h.beta) FILTER (WHERE h.horizon = 3) AS beta_3y
  FROM (SELECT DISTINCT study_id, series FROM fits) f
  LEFT JOIN horizon_betas h ON h.study_id = f.study_id AND h.series = f.series
  GROUP BY f.study_id, f.series
),
company_weighted AS (
  SELECT *, 0.5 * beta_3y + 0.25 * beta_5y + 0.25 * beta_10y AS weighted_beta FROM company_betas
)
