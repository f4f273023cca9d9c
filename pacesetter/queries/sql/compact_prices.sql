SELECT *
FROM (SELECT *, count(*) OVER (PARTITION BY ticker, snap_date) AS source_rows FROM prices)
WHERE snap_date IS NOT NULL AND isfinite(close)
QUALIFY row_number() OVER (PARTITION BY ticker, snap_date ORDER BY close, open, high, low, close_adj, volume) = 1
