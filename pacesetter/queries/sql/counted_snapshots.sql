-- The highest finite logged return of each ticker and pull.
SELECT ticker, pulled_at, max(return_frac) AS return_frac
FROM return_snapshots
WHERE isfinite(return_frac)
GROUP BY ALL
