WITH RECURSIVE links AS (
  SELECT DISTINCT a.basket_id, b.basket_id AS other FROM scan_universe a JOIN scan_universe b USING (ticker)
),
reach AS (
  SELECT basket_id, basket_id AS other FROM baskets
  UNION
  SELECT reach.basket_id, links.other FROM reach JOIN links ON links.basket_id = reach.other
),
grouped AS (SELECT basket_id, min(other) AS group_id FROM reach GROUP BY basket_id)
SELECT basket_id, group_id, group_baskets, group_tickers
FROM grouped
JOIN (
  SELECT group_id, count(DISTINCT basket_id) AS group_baskets, count(DISTINCT ticker) AS group_tickers
  FROM grouped LEFT JOIN scan_universe USING (basket_id)
  GROUP BY group_id
) USING (group_id)
