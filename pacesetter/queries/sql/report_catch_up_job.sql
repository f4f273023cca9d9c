WITH due AS (
  SELECT basket_id, report_month
  FROM (
    SELECT *, unnest(generate_series(date_trunc('month', coalesce(logged, watermark)), watermark,
                                     INTERVAL 1 MONTH))::DATE AS report_month
    FROM basket_watermarks
    LEFT JOIN (SELECT basket_id, max(report_month) AS logged FROM report_log GROUP BY basket_id) USING (basket_id)
  )
  WHERE logged IS NULL OR report_month > logged
),
scored AS (
  SELECT m.basket_id, m.report_month, m.ticker, m.ordinal,
         (e.close / nullif(s.close - coalesce(sum(d.exact_amount), 0)::DOUBLE, 0) - 1) * 100 AS return_pct
  FROM (SELECT * FROM due JOIN scan_universe USING (basket_id)) m
  ASOF JOIN counted_closes e ON e.ticker = m.ticker AND m.report_month > e.snap_date
  ASOF JOIN counted_closes s ON s.ticker = m.ticker AND (m.report_month - INTERVAL 1 YEAR)::DATE > s.snap_date
  LEFT JOIN counted_dividends d ON d.ticker = m.ticker AND d.snap_date > s.snap_date AND d.snap_date <= e.snap_date
  GROUP BY m.basket_id, m.report_month, m.ticker, m.ordinal, e.close, s.close
)
SELECT basket_id, report_month, ticker AS leader, return_pct
FROM scored
WHERE return_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY basket_id, report_month ORDER BY return_pct DESC, ordinal) = 1
