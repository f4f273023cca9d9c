-- What each month brought: from a ticker's last close before it to the last one within it.
SELECT e.ticker, e.month AS report_month,
       (e.close / nullif(s.close - coalesce(sum(d.exact_amount), 0)::DOUBLE, 0) - 1) * 100 AS forward_pct,
       if(s.close > 0, e.close / s.close - 1, NULL) AS forward_change
FROM month_ends e
ASOF JOIN counted_closes s ON s.ticker = e.ticker AND e.month > s.snap_date
LEFT JOIN counted_dividends d ON d.ticker = e.ticker AND d.snap_date > s.snap_date AND d.snap_date <= e.last_date
GROUP BY e.ticker, e.month, e.close, s.close
