WITH reached AS (
  SELECT ticker, max(snap_date) AS last_date
  FROM (SELECT * FROM prices UNION ALL BY NAME SELECT * FROM loaded_rows WHERE target = 'prices')
  GROUP BY ticker
),
moves AS (
  SELECT basket_id, watermark AS watermark_before, min(last_date) AS watermark_after,
         if(watermark IS NULL OR date_trunc('month', watermark) < date_trunc('month', min(last_date)),
            date_trunc('month', min(last_date))::DATE, NULL) AS report_month
  FROM basket_watermarks
  LEFT JOIN scan_universe USING (basket_id)
  LEFT JOIN reached USING (ticker)
  GROUP BY basket_id, watermark
),
closes AS (SELECT * FROM loaded_history WHERE target = 'prices'),
payouts AS (SELECT * FROM loaded_history WHERE target = 'dividends'),
scored AS (
  SELECT m.basket_id, m.ticker, m.ordinal, m.symbol,
         (e.value / nullif(s.value - coalesce(sum(d.value::DECIMAL(18, 6)), 0)::DOUBLE, 0) - 1) * 100 AS return_pct
  FROM (SELECT * FROM moves JOIN scan_universe USING (basket_id) WHERE report_month IS NOT NULL) m
  ASOF JOIN closes e ON e.ticker = m.ticker AND m.report_month > e.snap_date
  ASOF JOIN closes s ON s.ticker = m.ticker AND (m.report_month - INTERVAL 1 YEAR)::DATE > s.snap_date
  LEFT JOIN payouts d ON d.ticker = m.ticker AND d.snap_date > s.snap_date AND d.snap_date <= e.snap_date
  GROUP BY m.basket_id, m.ticker, m.ordinal, m.symbol, e.value, s.value
)
SELECT moves.*, ticker AS leader, return_pct, symbol || ' has the highest returns' AS subject
FROM moves
LEFT JOIN (
  SELECT * FROM scored
  WHERE return_pct IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY return_pct DESC, ordinal) = 1
) USING (basket_id)
