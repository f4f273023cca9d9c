WITH updates AS (
  SELECT date_trunc('month', pulled_at) AS month, min(pulled_at)::DATE AS update_date
  FROM stream_snapshot_changes
  WHERE previous_frac IS NOT NULL
  GROUP BY ticker, date_trunc('month', pulled_at)
)
SELECT DISTINCT update_date, count(*) OVER (PARTITION BY update_date) AS tickers,
       cume_dist() OVER (PARTITION BY month ORDER BY update_date) AS share_updated
FROM updates
