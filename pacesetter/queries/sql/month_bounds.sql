SELECT ticker, month, min(snap_date) AS first_date, max(snap_date) AS last_date,
       first(close ORDER BY snap_date) AS first_close, first(adj ORDER BY snap_date) AS first_adj,
       last(close ORDER BY snap_date) AS last_close, last(adj ORDER BY snap_date) AS last_adj,
       count(*) AS trading_days
FROM counted_bars
GROUP BY ALL
