WITH best AS (
  SELECT basket_id, report_month, lookback_months, ticker AS leader, return_pct
  FROM scan_universe
  JOIN lookback_returns USING (ticker)
  WHERE return_pct IS NOT NULL
  QUALIFY row_number()
    OVER (PARTITION BY basket_id, report_month, lookback_months ORDER BY return_pct DESC, ordinal) = 1
)
SELECT b.*, b.leader = y.leader AS same_as_12
FROM best b
LEFT JOIN (SELECT * FROM best WHERE lookback_months = 12) y USING (basket_id, report_month)
