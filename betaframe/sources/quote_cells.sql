-- Clean prices and rejected cells from the quote cells of each study sheet.
universe AS (
  SELECT study_id, series, bool_or(is_benchmark) AS is_benchmark
  FROM (SELECT study_id, series, false AS is_benchmark FROM members
        UNION ALL
        SELECT study_id, benchmark AS series, true AS is_benchmark FROM studies) u
  GROUP BY study_id, series
),
layout AS (
  SELECT u.study_id, u.series, u.is_benchmark, max(q.col_idx) AS col_idx,
         count(DISTINCT q.col_idx) AS n_columns, max(q.col_idx) IS NOT NULL AS found
  FROM universe u
  JOIN studies s ON s.study_id = u.study_id
  LEFT JOIN quotes q ON q.sheet = s.sheet AND q.series = u.series
  GROUP BY u.study_id, u.series, u.is_benchmark
),
cells AS (
  SELECT DISTINCT q.quote_id, q.row_no, q.date_text, q.price_text, l.study_id, l.series, l.is_benchmark
  FROM quotes q
  JOIN studies s ON s.sheet = q.sheet
  JOIN layout l ON l.study_id = s.study_id AND l.series = q.series AND l.col_idx = q.col_idx
),
cell_texts AS (
  SELECT *, regexp_replace(date_text, '^[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d_txt,
            regexp_replace(price_text, '^[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS p_txt
  FROM cells
),
parsed AS (
  SELECT quote_id, row_no, date_text, price_text, study_id, series, is_benchmark,
    CASE WHEN regexp_matches(d_txt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
         THEN CAST(try_strptime(d_txt, '%d/%m/%Y') AS DATE) END AS obs_date,
    CASE WHEN regexp_matches(p_txt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
          AND isfinite(TRY_CAST(p_txt AS DOUBLE))
         THEN TRY_CAST(p_txt AS DOUBLE) END AS price
  FROM cell_texts
),
reasoned AS (
  SELECT *,
    CASE WHEN obs_date IS NULL THEN 'bad_date'
         WHEN price IS NULL THEN 'bad_price'
         WHEN NOT (price > 0 AND price < 1000000) THEN 'out_of_bounds'
         WHEN obs_date < DATE '2015-01-01' THEN 'before_start' END AS reason
  FROM parsed
),
clean AS (
  SELECT study_id, series, obs_date, arg_max(price, row_no) AS price,
         bool_or(is_benchmark) AS is_benchmark, max(row_no) AS row_no
  FROM reasoned WHERE reason IS NULL
  GROUP BY study_id, series, obs_date
),
rejected AS (
  SELECT r.quote_id, r.study_id, r.series, r.row_no, r.date_text, r.price_text,
         coalesce(r.reason, 'superseded') AS reason
  FROM reasoned r
  LEFT JOIN clean c ON c.study_id = r.study_id AND c.series = r.series AND c.obs_date = r.obs_date
  WHERE r.reason IS NOT NULL OR r.row_no < c.row_no
)
