SELECT ticker, pulled_at, max(return_frac) FILTER (isfinite(return_frac)) AS return_frac
FROM return_snapshots
GROUP BY ticker, pulled_at
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY ticker)
