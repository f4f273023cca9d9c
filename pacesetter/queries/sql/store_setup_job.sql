SELECT table_name, ticker, count(*) AS row_count, min(snap_date) AS first_date, max(snap_date) AS last_date,
       count(*) FILTER (isfinite(value)) AS finite_values, max(value) FILTER (isfinite(value)) AS max_value
FROM (
  SELECT 'prices' AS table_name, ticker, snap_date, close AS value FROM prices
  UNION ALL
  SELECT 'dividends', ticker, snap_date, amount FROM dividends
  UNION ALL
  SELECT 'return_snapshots', ticker, pulled_at::DATE, return_frac FROM return_snapshots
)
GROUP BY ALL
