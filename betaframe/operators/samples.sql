-- Trailing horizon windows, weekday samples and the two-pass strict cadence rule.
panel_dates AS (SELECT DISTINCT study_id, obs_date FROM coverage_kept WHERE kept),
ends AS (SELECT study_id, max(obs_date) AS end_date FROM panel_dates GROUP BY study_id),
horizons AS (SELECT * FROM (VALUES (10), (5), (3)) h(horizon)),
windows AS (
  SELECT d.study_id, h.horizon, d.obs_date
  FROM panel_dates d JOIN ends e ON e.study_id = d.study_id CROSS JOIN horizons h
  WHERE d.obs_date >= CAST(e.end_date - to_years(h.horizon) AS DATE)
),
wd_dates AS (
  SELECT study_id, horizon, isodow(obs_date) - 1 AS weekday, obs_date FROM windows WHERE isodow(obs_date) <= 5
),
wd_ok AS (
  SELECT * FROM wd_dates QUALIFY count(*) OVER (PARTITION BY study_id, horizon, weekday) >= 2
),
pass1 AS (
  SELECT study_id, horizon, weekday, obs_date FROM (
    SELECT *, date_diff('day', lag(obs_date) OVER (PARTITION BY study_id, horizon, weekday ORDER BY obs_date), obs_date) AS gap
    FROM wd_ok) x
  WHERE gap IS NULL OR gap = 7
),
pass2 AS (
  SELECT study_id, horizon, weekday, obs_date FROM (
    SELECT *, date_diff('day', lag(obs_date) OVER (PARTITION BY study_id, horizon, weekday ORDER BY obs_date), obs_date) AS gap
    FROM pass1) x
  WHERE gap IS NULL OR gap = 7
),
samples AS (
  SELECT study_id, horizon, weekday, obs_date,
    row_number() OVER (PARTITION BY study_id, horizon, weekday ORDER BY obs_date) AS position,
    lag(obs_date) OVER (PARTITION BY study_id, horizon, weekday ORDER BY obs_date) AS prev_date
  FROM (SELECT * FROM pass2 QUALIFY count(*) OVER (PARTITION BY study_id, horizon, weekday) >= 2) y
)
