-- What a load from the baskets' watermarks inserts, with fetch times.
SELECT *
FROM (
  SELECT 'prices' AS target, * FROM unstored_bars
  UNION ALL BY NAME
  SELECT 'dividends' AS target, * FROM unstored_payouts
)
SEMI JOIN scan_feed_since USING (ticker, snap_date)
