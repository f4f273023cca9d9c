WITH ends AS (
  SELECT * FROM counted_bars QUALIFY snap_date = max(snap_date) OVER (PARTITION BY ticker, month)
),
starts AS (
  UNPIVOT (
    SELECT e.ticker, e.month,
           min(b.snap_date) FILTER (b.month = e.month - INTERVAL 1 YEAR) AS same_first_last,
           max(b.snap_date) FILTER (b.month = e.month - INTERVAL 1 YEAR) AS same_last_last,
           min(b.snap_date) FILTER (b.month > e.month - INTERVAL 1 YEAR) AS next_first_last
    FROM ends e
    JOIN counted_bars b USING (ticker)
    GROUP BY ALL
  ) ON same_first_last, same_last_last, next_first_last INTO NAME convention VALUE start_date
),
periods AS (
  SELECT p.*, e.snap_date AS end_date, s.close AS start_close, s.adj AS start_adj, e.close AS end_close,
         e.adj AS end_adj,
         coalesce(sum(d.exact_amount), 0)::DOUBLE AS paid
  FROM starts p
  JOIN ends e ON e.ticker = p.ticker AND e.month = p.month
  JOIN counted_bars s ON s.ticker = p.ticker AND s.snap_date = p.start_date
  LEFT JOIN counted_dividends d ON d.ticker = p.ticker AND d.snap_date BETWEEN s.snap_date AND e.snap_date
  GROUP BY ALL
)
SELECT ticker, month, convention, unnest(['close', 'close_adj', 'close_dividends']) AS basis, start_date, end_date,
       (unnest([end_close / nullif(start_close, 0), end_adj / nullif(start_adj, 0),
                end_close / nullif(start_close - paid, 0)]) - 1) * 100 AS return_pct
FROM periods
