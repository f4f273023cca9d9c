SELECT ticker, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, sum(fetch_rows)::BIGINT AS feed_rows,
       max(newest) AS newest_bar
FROM (
  SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY ticker ORDER BY fetched_at) AS session_number
  FROM (
    SELECT ticker, fetched_at, count(*) AS fetch_rows, max(snap_date) AS newest,
           fetched_at > lag(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at) + INTERVAL 36 HOUR AS after_break
    FROM market_feed
    GROUP BY ticker, fetched_at
  )
)
GROUP BY ticker, session_number
