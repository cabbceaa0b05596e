-- Study calendar, coverage rules and the carried-forward panel (an ASOF join).
shorts AS (
  SELECT study_id, series, bool_or(is_benchmark) AS is_benchmark, count(*) AS n_rows, count(*) >= 51 AS kept
  FROM clean GROUP BY study_id, series
),
kept_prices AS (
  SELECT c.* FROM clean c JOIN shorts s ON s.study_id = c.study_id AND s.series = c.series WHERE s.kept
),
calendar AS (SELECT DISTINCT study_id, obs_date FROM kept_prices),
firsts AS (
  SELECT study_id, series, bool_or(is_benchmark) AS is_benchmark, min(obs_date) AS first_date
  FROM kept_prices GROUP BY study_id, series
),
coverage AS (
  SELECT c.study_id, c.obs_date,
    count(*) FILTER (WHERE NOT f.is_benchmark AND f.first_date <= c.obs_date) AS n_stocks_priced,
    coalesce(bool_or(f.is_benchmark AND f.first_date <= c.obs_date), false) AS has_benchmark
  FROM calendar c JOIN firsts f ON f.study_id = c.study_id
  GROUP BY c.study_id, c.obs_date
),
coverage_kept AS (SELECT *, has_benchmark AND n_stocks_priced >= 5 AS kept FROM coverage),
grid AS (
  SELECT c.study_id, f.series, f.is_benchmark, c.obs_date
  FROM coverage_kept c JOIN firsts f ON f.study_id = c.study_id
  WHERE c.kept
),
panel AS (
  SELECT g.study_id, g.series, g.obs_date, k.price, k.obs_date <> g.obs_date AS is_filled, g.is_benchmark
  FROM grid g ASOF JOIN kept_prices k
    ON g.study_id = k.study_id AND g.series = k.series AND g.obs_date >= k.obs_date
)
