SELECT ticker, snap_date, count(*) AS fetches, count(*) FILTER (revised) AS revisions,
       first(close ORDER BY fetched_at) AS first_close, last(close ORDER BY fetched_at) AS last_close,
       max(fetched_at) FILTER (revised) AS settled_at
FROM (
  SELECT *, close <> lag(close) OVER (PARTITION BY ticker, snap_date ORDER BY fetched_at) AS revised
  FROM (SELECT ticker, snap_date, fetched_at, min(close) AS close FROM market_feed WHERE isfinite(close) GROUP BY ALL)
)
GROUP BY ticker, snap_date
HAVING bool_or(revised)
