SELECT * FROM prices
UNION ALL
SELECT ticker, snap_date, open, high, low, close, close_adj, volume
FROM load_prices
ANTI JOIN prices USING (ticker, snap_date)
WHERE snap_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, snap_date ORDER BY open, high, low, close, close_adj, volume) = 1
