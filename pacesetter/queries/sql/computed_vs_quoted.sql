SELECT r.ticker, report_month, return_pct, 100 * arg_max(return_frac, pulled_at) AS quoted_pct,
       return_pct - quoted_pct AS gap_pct
FROM trailing_total_return r
JOIN counted_snapshots s ON s.ticker = r.ticker AND date_trunc('month', pulled_at) = report_month
WHERE return_pct IS NOT NULL
GROUP BY r.ticker, report_month, return_pct
