SELECT *
FROM market_feed f
WHERE EXISTS (
  SELECT 1
  FROM scan_universe u
  JOIN basket_watermarks USING (basket_id)
  WHERE u.ticker = f.ticker AND (watermark IS NULL OR f.snap_date >= watermark - 7)
)
