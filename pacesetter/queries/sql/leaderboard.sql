SELECT basket_id, report_month, ticker, symbol, description, rounded_pct,
       row_number() OVER (PARTITION BY basket_id, report_month ORDER BY rounded_pct DESC, ordinal) AS rank
FROM basket_entries
WHERE described
