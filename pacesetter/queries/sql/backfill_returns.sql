WITH closes AS (
  SELECT * FROM counted_closes
  UNION ALL
  SELECT ticker, snap_date, close FROM unstored_bars WHERE isfinite(close)
),
payouts AS (
  SELECT ticker, snap_date, amount FROM counted_dividends
  UNION ALL
  SELECT ticker, snap_date, amount FROM unstored_payouts WHERE isfinite(amount)
),
months AS (
  SELECT ticker, unnest(generate_series(date_trunc('month', min(snap_date)), (SELECT max(snap_date) FROM closes),
                                        INTERVAL 1 MONTH))::DATE AS report_month
  FROM closes
  GROUP BY ticker
),
fresh AS (
  SELECT m.ticker, m.report_month, s.snap_date AS start_date, e.snap_date AS end_date, s.close AS start_close,
         e.close AS end_close, coalesce(sum(d.amount::DECIMAL(18, 6)), 0)::DOUBLE AS dividends
  FROM months m
  ASOF JOIN closes e ON e.ticker = m.ticker AND m.report_month > e.snap_date
  ASOF JOIN closes s ON s.ticker = m.ticker AND (m.report_month - INTERVAL 1 YEAR)::DATE > s.snap_date
  LEFT JOIN payouts d ON d.ticker = m.ticker AND d.snap_date > s.snap_date AND d.snap_date <= e.snap_date
  GROUP BY ALL
)
SELECT ticker, report_month, if(o.start_date IS NULL, 'insert', 'update') AS action, o.return_pct AS old_pct,
       (f.end_close / nullif(f.start_close - f.dividends, 0) - 1) * 100 AS return_pct
FROM fresh f
LEFT JOIN trailing_total_return o USING (ticker, report_month)
WHERE o.start_date IS NULL OR o.start_date <> f.start_date OR o.end_date <> f.end_date OR o.dividends <> f.dividends
