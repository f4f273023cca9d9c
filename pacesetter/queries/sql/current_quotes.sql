-- The return on each ticker's newest page, where that page can be read.
SELECT ticker, return_frac
FROM extract_page_returns
WHERE ticker IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1 AND return_frac IS NOT NULL
