SELECT ticker, snap_date, start_date, dividends,
       (end_close / nullif(start_close - dividends, 0) - 1) * 100 AS return_pct
FROM (
  SELECT e.ticker, e.snap_date, s.snap_date AS start_date, s.close AS start_close, e.close AS end_close,
         coalesce(sum(d.exact_amount), 0)::DOUBLE AS dividends
  FROM counted_closes e
  ASOF JOIN counted_closes s ON s.ticker = e.ticker AND (e.snap_date - INTERVAL 1 YEAR)::DATE >= s.snap_date
  LEFT JOIN counted_dividends d ON d.ticker = e.ticker AND d.snap_date > s.snap_date AND d.snap_date <= e.snap_date
  GROUP BY ALL
)
