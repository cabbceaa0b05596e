-- Least-squares fits; p-values from the finite Student-t series (Abramowitz and Stegun 26.7.3-4).
moments AS (
  SELECT study_id, horizon, weekday, series, count(*) AS n, avg(mkt_ret) AS mx, avg(ret) AS my,
    regr_sxx(ret, mkt_ret) AS sxx, regr_sxy(ret, mkt_ret) AS sxy, regr_syy(ret, mkt_ret) AS syy
  FROM pairs GROUP BY study_id, horizon, weekday, series
),
fits_se AS (
  SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx END AS beta,
    CASE WHEN sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / n / sxx) END AS beta_se
  FROM moments
),
fits_t AS (SELECT *, CASE WHEN beta_se > 0 THEN beta / beta_se END AS t_statistic FROM fits_se),
p_theta AS (
  SELECT DISTINCT t_statistic AS t, n - 2 AS nu, atan(abs(t_statistic) / sqrt(n - 2)) AS th
  FROM fits_t WHERE t_statistic IS NOT NULL AND n - 2 >= 1
),
p_values AS (
  SELECT t, nu,
    CASE WHEN nu % 2 = 0 THEN
      1 - sin(th) * list_sum(list_transform(range(0, nu // 2),
            lambda j: exp(lgamma(j + 0.5) - lgamma(j + 1) - lgamma(0.5)) * pow(cos(th), 2 * j)))
    ELSE
      1 - (2 / pi()) * (th + sin(th) * cos(th) * coalesce(list_sum(list_transform(range(0, nu // 2),
            lambda j: exp(lgamma(j + 1) + lgamma(1.5) - lgamma(j + 1.5)) * pow(cos(th), 2 * j))), 0))
    END AS p
  FROM p_theta
),
fits AS (
  SELECT f.study_id, f.horizon, f.weekday, f.series, f.n AS observations, f.beta,
    CASE WHEN f.sxx > 0 THEN f.my - f.beta * f.mx END AS alpha,
    CASE WHEN f.sxx > 0 AND f.syy > 0 THEN f.sxy * f.sxy / (f.sxx * f.syy) END AS r_squared,
    f.beta_se, f.t_statistic,
    CASE WHEN f.beta_se = 0 AND f.beta <> 0 THEN 0.0 ELSE pv.p END AS p_value,
    'ols' AS method
  FROM fits_t f LEFT JOIN p_values pv ON pv.t = f.t_statistic AND pv.nu = f.n - 2
)
