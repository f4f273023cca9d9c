WITH merged AS (
  SELECT ticker, max(snap_date) AS last_date
  FROM (SELECT ticker, snap_date FROM prices UNION ALL SELECT ticker, snap_date FROM load_prices)
  GROUP BY ticker
)
SELECT basket_id, watermark AS watermark_before, min(last_date) AS watermark_after,
       watermark_after IS NOT NULL
         AND (watermark IS NULL OR date_trunc('month', watermark_after) > date_trunc('month', watermark)) AS rolled_over
FROM basket_watermarks
LEFT JOIN scan_universe USING (basket_id)
LEFT JOIN merged USING (ticker)
GROUP BY basket_id, watermark
