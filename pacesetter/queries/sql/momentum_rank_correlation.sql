SELECT report_month, count(*) AS tickers,
       if(count(DISTINCT past) > 1 AND count(DISTINCT future) > 1, corr(past, future), NULL) AS rank_correlation
FROM (
  SELECT report_month,
         rank() OVER (PARTITION BY report_month ORDER BY return_pct)
           + (count(*) OVER (PARTITION BY report_month, return_pct) - 1) / 2 AS past,
         rank() OVER (PARTITION BY report_month ORDER BY forward_change)
           + (count(*) OVER (PARTITION BY report_month, forward_change) - 1) / 2 AS future
  FROM trailing_total_return
  JOIN forward_returns USING (ticker, report_month)
  WHERE return_pct IS NOT NULL AND forward_change IS NOT NULL
)
GROUP BY report_month
HAVING count(*) >= 3
