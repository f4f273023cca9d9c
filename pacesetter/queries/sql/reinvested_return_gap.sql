WITH payouts AS (
  SELECT d.*, c.close
  FROM counted_dividends d
  ASOF JOIN counted_closes c ON c.ticker = d.ticker AND d.snap_date >= c.snap_date
)
SELECT p.ticker, p.month, p.published_pct,
       (e.close / nullif(s.close - coalesce(sum(d.exact_amount), 0)::DOUBLE, 0) - 1) * 100 AS subtracted_pct,
       if(min(d.close) <= 0, NULL,
         (e.close / s.close * coalesce(product(1 + d.amount / nullif(d.close, 0)), 1) - 1) * 100)
         AS reinvested_pct
FROM counted_published p
JOIN month_ends e ON e.ticker = p.ticker AND e.month = p.month AND e.close > 0
JOIN month_ends s ON s.ticker = p.ticker AND s.month = p.month - INTERVAL 1 YEAR AND s.close > 0
LEFT JOIN payouts d ON d.ticker = p.ticker AND d.snap_date > s.last_date AND d.snap_date <= e.last_date
GROUP BY p.ticker, p.month, p.published_pct, e.close, s.close
