WITH leftovers AS (
  SELECT 'prices' AS target, ticker, snap_date, close AS value
  FROM load_prices ANTI JOIN prices USING (ticker, snap_date)
  WHERE snap_date <= DATE '2000-01-01'
  QUALIFY row_number() OVER (PARTITION BY ticker, snap_date ORDER BY open, high, low, close, close_adj, volume) = 1
  UNION ALL
  SELECT 'dividends', ticker, snap_date, min(amount)
  FROM load_dividends ANTI JOIN dividends USING (ticker, snap_date)
  WHERE snap_date <= DATE '2000-01-01'
  GROUP BY ticker, snap_date
)
SELECT * FROM leftovers
UNION ALL
SELECT target, ticker, snap_date, coalesce(close, amount)
FROM loaded_rows ANTI JOIN leftovers USING (target, ticker, snap_date)
