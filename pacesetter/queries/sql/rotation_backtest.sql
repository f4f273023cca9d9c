WITH growths AS (
  SELECT e.ticker, e.month AS report_month, e.close / (s.close - coalesce(sum(d.exact_amount), 0)::DOUBLE) AS growth
  FROM month_ends e
  ASOF JOIN counted_closes s ON s.ticker = e.ticker AND e.month > s.snap_date
  LEFT JOIN counted_dividends d ON d.ticker = e.ticker AND d.snap_date > s.snap_date AND d.snap_date <= e.last_date
  GROUP BY e.ticker, e.month, e.close, s.close
  HAVING e.close > 0 AND s.close > 0 AND s.close - coalesce(sum(d.exact_amount), 0)::DOUBLE > 0
),
months AS (
  SELECT basket_id, min(report_month) AS first_month,
         unnest(generate_series(min(report_month), max(report_month), INTERVAL 1 MONTH))::DATE AS report_month
  FROM basket_leader
  GROUP BY basket_id
),
rotated AS (
  SELECT basket_id, report_month, ticker AS holding, product(coalesce(growth, 1)) OVER so_far AS rotation_value,
         ticker <> lag(ticker) OVER so_far AS switched
  FROM (
    SELECT m.basket_id, m.report_month, leader AS ticker
    FROM months m
    ASOF JOIN basket_leader l ON l.basket_id = m.basket_id AND m.report_month >= l.report_month
  )
  LEFT JOIN growths USING (ticker, report_month)
  WINDOW so_far AS (PARTITION BY basket_id ORDER BY report_month)
),
held AS (
  SELECT basket_id, report_month, avg(worth) AS hold_value
  FROM (
    SELECT m.basket_id, m.report_month,
           product(coalesce(growth, 1)) OVER (PARTITION BY m.basket_id, e.ticker ORDER BY m.report_month) AS worth
    FROM months m
    JOIN basket_entries e ON e.basket_id = m.basket_id AND e.report_month = m.first_month
    LEFT JOIN growths g ON g.ticker = e.ticker AND g.report_month = m.report_month
  )
  GROUP BY ALL
)
SELECT basket_id, report_month, holding, rotation_value, hold_value,
       greatest(1, max(rotation_value) OVER so_far) AS peak_value, count(*) FILTER (switched) OVER so_far AS switches
FROM rotated
JOIN held USING (basket_id, report_month)
WINDOW so_far AS (PARTITION BY basket_id ORDER BY report_month)
