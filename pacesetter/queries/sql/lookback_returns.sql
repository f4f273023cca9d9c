-- Total returns over the last 1, 3, 6 and 12 months before every report month.
SELECT *, (end_close / nullif(start_close - dividends, 0) - 1) * 100 AS return_pct
FROM (
  SELECT m.ticker, m.report_month, m.lookback_months, s.snap_date AS start_date, e.snap_date AS end_date,
         s.close AS start_close, e.close AS end_close, coalesce(sum(d.exact_amount), 0)::DOUBLE AS dividends
  FROM (SELECT *, unnest([1, 3, 6, 12])::BIGINT AS lookback_months FROM ticker_months) m
  ASOF JOIN counted_closes e ON e.ticker = m.ticker AND m.report_month > e.snap_date
  ASOF JOIN counted_closes s
    ON s.ticker = m.ticker AND (m.report_month - to_months(m.lookback_months::INT))::DATE > s.snap_date
  LEFT JOIN counted_dividends d ON d.ticker = m.ticker AND d.snap_date > s.snap_date AND d.snap_date <= e.snap_date
  GROUP BY ALL
)
