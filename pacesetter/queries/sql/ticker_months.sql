-- Every report month from a ticker's first month to the last month with any close.
SELECT ticker, unnest(generate_series(first_month, last_date, INTERVAL 1 MONTH))::DATE AS report_month
FROM (
  SELECT ticker, date_trunc('month', min(snap_date)) AS first_month, max(max(snap_date)) OVER () AS last_date
  FROM counted_closes
  GROUP BY ticker
)
