SELECT *, lag(return_frac) OVER (PARTITION BY ticker ORDER BY pulled_at) AS previous_frac
FROM counted_snapshots
QUALIFY previous_frac IS NULL OR previous_frac <> return_frac
