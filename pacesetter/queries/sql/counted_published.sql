-- The lowest finite published figure of each ticker and month.
SELECT ticker, month, min(published_pct) AS published_pct
FROM published_returns
WHERE month IS NOT NULL AND isfinite(published_pct)
GROUP BY ALL
