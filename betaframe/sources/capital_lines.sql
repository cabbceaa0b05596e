-- Capital-structure lines: trimmed names, percent shares, last valid line per company.
cap_texts AS (
  SELECT *, regexp_replace(company_text, '^[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company,
    regexp_replace(regexp_replace(regexp_replace(ev_text, '^[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%$', ''), '^[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ev,
    regexp_replace(regexp_replace(regexp_replace(dv_text, '^[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%$', ''), '^[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dv
  FROM capital_rows
),
cap_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(ev, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(ev AS DOUBLE) / 100 END AS equity_ratio,
    CASE WHEN regexp_matches(dv, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(dv AS DOUBLE) / 100 END AS debt_ratio
  FROM cap_texts
),
cap_reasoned AS (
  SELECT *,
    CASE WHEN company IS NULL OR company = '' THEN 'blank_name'
         WHEN equity_ratio IS NULL THEN 'bad_equity'
         WHEN debt_ratio IS NULL THEN 'bad_debt' END AS reason
  FROM cap_parsed
),
capital AS (
  SELECT study_id, company, arg_max(equity_ratio, line_no) AS equity_ratio, arg_max(debt_ratio, line_no) AS debt_ratio,
    CASE WHEN arg_max(equity_ratio, line_no) > 0 THEN arg_max(debt_ratio, line_no) / arg_max(equity_ratio, line_no) ELSE 0.0 END AS debt_to_equity
  FROM cap_reasoned WHERE reason IS NULL
  GROUP BY study_id, company
)
