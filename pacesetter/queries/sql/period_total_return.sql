WITH answered AS (
  SELECT request_id, s.snap_date AS from_date, e.snap_date AS to_date, s.close AS start_close, e.close AS end_close,
         coalesce(sum(d.exact_amount), 0)::DOUBLE AS dividends
  FROM (SELECT * FROM lookups WHERE start_date <= end_date) l
  ASOF JOIN counted_closes s ON s.ticker = l.ticker AND l.start_date > s.snap_date
  ASOF JOIN counted_closes e ON e.ticker = l.ticker AND l.end_date > e.snap_date
  LEFT JOIN counted_dividends d ON d.ticker = l.ticker AND d.snap_date > s.snap_date AND d.snap_date <= e.snap_date
  GROUP BY ALL
)
SELECT request_id,
       CASE WHEN ticker IS NULL OR start_date IS NULL OR end_date IS NULL OR start_date > end_date THEN 'invalid'
            WHEN from_date IS NULL THEN 'no_history' ELSE 'ok' END AS status,
       from_date, to_date, dividends, (end_close / nullif(start_close - dividends, 0) - 1) * 100 AS return_pct
FROM lookups
LEFT JOIN answered USING (request_id)
