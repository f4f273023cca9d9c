SELECT basket_id, ticker AS leader, return_frac, fetched_at, count(*) OVER (PARTITION BY basket_id) AS quoted_tickers
FROM scan_universe
JOIN (
  SELECT * FROM extract_page_returns
  WHERE return_frac IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
) USING (ticker)
QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY return_frac DESC, ordinal) = 1
