WITH fetches AS (
  SELECT ticker, fetched_at, max(max(snap_date)) OVER (PARTITION BY ticker ORDER BY fetched_at) AS frontier
  FROM market_feed
  GROUP BY ticker, fetched_at
)
SELECT b.*, frontier, frontier - snap_date AS days_behind, frontier - snap_date > 7 AS beyond_overlap
FROM (SELECT ticker, snap_date, min(fetched_at) AS first_fetched_at FROM market_feed GROUP BY ALL) b
ASOF JOIN fetches f ON f.ticker = b.ticker AND b.first_fetched_at > f.fetched_at
WHERE frontier > snap_date
