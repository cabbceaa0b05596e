-- Weekly returns between sample dates, whole-date rules, sample sizes and regression pairs.
weekly_returns AS (
  SELECT s.study_id, s.horizon, s.weekday, p.series, s.obs_date, p.price / p0.price - 1 AS ret,
    CAST(date_diff('day', s.prev_date, s.obs_date) AS INTEGER) AS span_days, p.is_benchmark
  FROM samples s
  JOIN panel p ON p.study_id = s.study_id AND p.obs_date = s.obs_date
  JOIN panel p0 ON p0.study_id = s.study_id AND p0.series = p.series AND p0.obs_date = s.prev_date
  WHERE s.position > 1
),
panel_counts AS (
  SELECT study_id, count(DISTINCT series) AS n_series,
         count(DISTINCT series) FILTER (WHERE NOT is_benchmark) AS n_stocks
  FROM panel GROUP BY study_id
),
verdicts AS (
  SELECT r.study_id, r.horizon, r.weekday, r.obs_date,
    CASE WHEN count(*) < max(c.n_series) THEN 'incomplete'
         WHEN bool_or(r.ret <= -0.5 OR r.ret >= 1.0) THEN 'outlier'
         WHEN abs(max(r.ret) FILTER (WHERE r.is_benchmark)) < 0.0001 THEN 'flat_benchmark'
         WHEN count(*) FILTER (WHERE NOT r.is_benchmark AND abs(r.ret) < 0.0001) > 0.5 * max(c.n_stocks) THEN 'stale'
    END AS drop_reason,
    max(r.ret) FILTER (WHERE r.is_benchmark) AS mkt_ret
  FROM weekly_returns r JOIN panel_counts c ON c.study_id = r.study_id
  GROUP BY r.study_id, r.horizon, r.weekday, r.obs_date
),
min_obs AS (
  SELECT study_id, horizon, weekday, count(*) FILTER (WHERE drop_reason IS NULL) AS n_dates,
         count(*) FILTER (WHERE drop_reason IS NULL) >= 20 AS kept
  FROM verdicts GROUP BY study_id, horizon, weekday
),
pairs AS (
  SELECT r.study_id, r.horizon, r.weekday, r.series, r.obs_date, r.ret, v.mkt_ret, r.span_days
  FROM weekly_returns r
  JOIN verdicts v ON v.study_id = r.study_id AND v.horizon = r.horizon AND v.weekday = r.weekday AND v.obs_date = r.obs_date
  JOIN min_obs m ON m.study_id = r.study_id AND m.horizon = r.horizon AND m.weekday = r.weekday
  WHERE NOT r.is_benchmark AND v.drop_reason IS NULL AND m.kept
)
