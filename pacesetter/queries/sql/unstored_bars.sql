-- The feed's first offer for every bar that isn't stored.
SELECT *
FROM split_prices
ANTI JOIN prices USING (ticker, snap_date)
QUALIFY row_number()
  OVER (PARTITION BY ticker, snap_date ORDER BY fetched_at, open, high, low, close, close_adj, volume) = 1
