SELECT ticker, snap_date, previous_close, close, close / previous_close AS ratio,
       CASE WHEN earlier IS NOT NULL AND greatest(earlier, close) <= 1.5 * least(earlier, close) THEN 'recovery'
            WHEN later IS NULL THEN 'open'
            WHEN greatest(later, previous_close) <= 1.5 * least(later, previous_close) THEN 'spike'
            ELSE 'shift' END AS kind
FROM (
  SELECT *, lag(close, 2) OVER days AS earlier, lag(close) OVER days AS previous_close, lead(close) OVER days AS later
  FROM (
    SELECT ticker, snap_date, min(close) AS close
    FROM prices
    WHERE snap_date IS NOT NULL AND isfinite(close) AND close > 0
    GROUP BY ALL
  )
  WINDOW days AS (PARTITION BY ticker ORDER BY snap_date)
)
WHERE greatest(close, previous_close) > 1.5 * least(close, previous_close)
