SELECT *
FROM (
  SELECT 'load_prices' AS table_name, ticker, snap_date, close AS value FROM load_prices
  UNION ALL
  SELECT 'load_dividends', ticker, snap_date, amount FROM load_dividends
)
WHERE (snap_date > DATE '2000-01-01') IS NOT TRUE
