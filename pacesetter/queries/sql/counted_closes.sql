-- The lowest finite close of each ticker and day.
SELECT ticker, snap_date, min(close) AS close
FROM prices
WHERE snap_date IS NOT NULL AND isfinite(close)
GROUP BY ALL
