WITH incoming AS (
  SELECT ticker, snap_date, printf('%.2f', f.close)::DOUBLE AS close, printf('%.2f', f.close_adj)::DOUBLE AS close_adj,
         volume
  FROM market_feed f
  WHERE isfinite(f.close)
  QUALIFY row_number() OVER (PARTITION BY ticker, snap_date ORDER BY fetched_at DESC, f.close, f.close_adj, volume) = 1
)
SELECT i.ticker, i.snap_date, if(count(p.ticker) = 0, 'insert', 'update') AS action, count(p.ticker) AS replaced_rows,
       min(p.close) FILTER (isfinite(p.close)) AS old_close, i.close, i.close_adj, i.volume
FROM incoming i
LEFT JOIN prices p ON p.ticker = i.ticker AND p.snap_date = i.snap_date
GROUP BY i.ticker, i.snap_date, i.close, i.close_adj, i.volume
HAVING bool_or(p.close IS DISTINCT FROM i.close OR p.close_adj IS DISTINCT FROM i.close_adj
               OR p.volume IS DISTINCT FROM i.volume)
