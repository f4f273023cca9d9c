WITH factors AS (
  SELECT d.ticker, d.snap_date, 1 - d.amount / p.close AS factor
  FROM counted_dividends d
  ASOF JOIN counted_closes p ON p.ticker = d.ticker AND d.snap_date > p.snap_date
  WHERE d.amount > 0 AND d.amount < p.close
)
SELECT c.ticker, c.snap_date, c.close, c.close * coalesce(product(f.factor), 1) AS rebuilt_adj,
       count(f.factor) AS later_dividends
FROM counted_closes c
LEFT JOIN factors f ON f.ticker = c.ticker AND f.snap_date > c.snap_date
GROUP BY c.ticker, c.snap_date, c.close
