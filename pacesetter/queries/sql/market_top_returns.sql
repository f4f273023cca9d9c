SELECT report_month, row_number() OVER (PARTITION BY report_month ORDER BY return_pct DESC, ticker) AS rank, ticker,
       return_pct
FROM trailing_total_return
WHERE return_pct IS NOT NULL AND date_trunc('month', end_date) = report_month - INTERVAL 1 MONTH
QUALIFY rank <= 10
