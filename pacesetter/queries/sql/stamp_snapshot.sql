SELECT ticker, (SELECT date_trunc('second', max(fetched_at)) FROM quote_pages) AS pulled_at, return_frac
FROM current_quotes
SEMI JOIN scan_universe USING (ticker)
