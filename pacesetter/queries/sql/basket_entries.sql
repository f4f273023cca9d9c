-- Every return of every basket's tickers.
SELECT u.*, r.report_month, r.return_pct, round_even(r.return_pct * 100, 0) / 100 + 0 AS rounded_pct
FROM scan_universe u
JOIN trailing_total_return r USING (ticker)
WHERE r.return_pct IS NOT NULL
