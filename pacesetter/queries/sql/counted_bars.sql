-- Each ticker's row with the lowest finite close of the day, then the lowest finite adjusted close.
SELECT ticker, snap_date, date_trunc('month', snap_date)::DATE AS month, close,
       if(isfinite(close_adj), close_adj, NULL) AS adj
FROM prices
WHERE snap_date IS NOT NULL AND isfinite(close)
QUALIFY row_number() OVER (PARTITION BY ticker, snap_date ORDER BY close, adj NULLS LAST) = 1
