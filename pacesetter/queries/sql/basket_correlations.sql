WITH changes AS (
  SELECT basket_id, e.ticker, e.month, e.close / s.close - 1 AS change
  FROM month_ends e
  JOIN month_ends s ON s.ticker = e.ticker AND s.month = e.month - INTERVAL 1 MONTH
  JOIN scan_universe u ON u.ticker = e.ticker
  WHERE e.close > 0 AND s.close > 0
)
SELECT basket_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS months,
       if(count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1, corr(a.change, b.change), NULL) AS correlation
FROM changes a
JOIN changes b USING (basket_id, month)
WHERE a.ticker < b.ticker
GROUP BY ALL
HAVING count(*) >= 12
