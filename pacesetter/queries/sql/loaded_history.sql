-- The counted closes and amounts after a load. Rows that were stored before it have always been known.
SELECT target, ticker, snap_date, coalesce(close, amount) AS value, fetched_at
FROM loaded_rows
WHERE isfinite(coalesce(close, amount))
UNION ALL
SELECT 'prices', ticker, snap_date, close, '-infinity'::TIMESTAMP FROM counted_closes
UNION ALL
SELECT 'dividends', ticker, snap_date, amount, '-infinity'::TIMESTAMP FROM counted_dividends
