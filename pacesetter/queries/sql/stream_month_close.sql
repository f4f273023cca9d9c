WITH awaited AS (
  SELECT basket_id, ticker, last_date,
         unnest(generate_series(date_trunc('month', watermark) + INTERVAL 1 MONTH,
                                (SELECT max(snap_date) FROM market_feed), INTERVAL 1 MONTH))::DATE AS report_month
  FROM scan_universe
  JOIN basket_watermarks USING (basket_id)
  JOIN last_date_per_ticker USING (ticker)
  WHERE last_date IS NOT NULL
),
fired AS (
  SELECT basket_id, report_month, max(entered_at) AS fired_at
  FROM (
    SELECT basket_id, report_month,
           (SELECT min(fetched_at) FROM loaded_rows r
            WHERE r.target = 'prices' AND r.ticker = a.ticker AND r.snap_date >= a.report_month) AS entered_at
    FROM awaited a
    WHERE last_date < report_month
  )
  GROUP BY ALL
  HAVING count(entered_at) = count(*)
),
periods AS (
  SELECT basket_id, report_month, fired_at, ticker, ordinal,
         max({'date': snap_date, 'close': value}) FILTER (snap_date < report_month - INTERVAL 1 YEAR) AS s,
         max({'date': snap_date, 'close': value}) FILTER (snap_date < report_month) AS e
  FROM fired
  JOIN scan_universe USING (basket_id)
  JOIN loaded_history USING (ticker)
  WHERE target = 'prices' AND fetched_at <= fired_at
  GROUP BY ALL
),
scored AS (
  SELECT *, (e.close / nullif(s.close - (
    SELECT coalesce(sum(value::DECIMAL(18, 6)), 0)::DOUBLE
    FROM loaded_history d
    WHERE target = 'dividends' AND d.ticker = p.ticker AND fetched_at <= fired_at AND snap_date > s.date
      AND snap_date <= e.date
  ), 0) - 1) * 100 AS return_pct
  FROM periods p
)
SELECT fired.*, ticker AS leader, return_pct
FROM fired
LEFT JOIN (
  SELECT * FROM scored
  WHERE return_pct IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY basket_id, report_month ORDER BY return_pct DESC, ordinal) = 1
) USING (basket_id, report_month)
