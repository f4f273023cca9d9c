-- Each month that a later run could report, with the last fetch time that it would know of.
WITH possible AS (
  SELECT basket_id, report_month, 3::BIGINT AS run, TIMESTAMP '2024-06-15 23:59:59.999999' AS known_at, watermark
  FROM (
    SELECT *, unnest(generate_series(date_trunc('month', least(logged, watermark, opening)), watermark,
                                     INTERVAL 1 MONTH))::DATE AS report_month
    FROM (
      SELECT basket_id, min(last_date) AS opening, min(greatest(last_date, loaded_date)) AS watermark
      FROM scan_universe
      LEFT JOIN last_date_per_ticker USING (ticker)
      LEFT JOIN (
        SELECT ticker, max(snap_date) AS loaded_date FROM loaded_rows
        WHERE target = 'prices' AND fetched_at < '2024-06-16' GROUP BY ticker
      ) USING (ticker)
      GROUP BY basket_id
    )
    LEFT JOIN (SELECT basket_id, max(report_month) AS logged FROM report_log GROUP BY basket_id) USING (basket_id)
  )
  UNION ALL
  SELECT basket_id, report_month, 4, greatest(fired_at, TIMESTAMP '2024-06-15 23:59:59.999999'), NULL
  FROM stream_month_close
  WHERE fired_at >= '2024-05-16'
),
periods AS (
  SELECT basket_id, report_month, run, known_at, watermark, ticker, ordinal,
         max({'date': snap_date, 'close': value}) FILTER (snap_date < report_month - INTERVAL 1 YEAR) AS s,
         max({'date': snap_date, 'close': value}) FILTER (snap_date < report_month) AS e
  FROM possible
  JOIN scan_universe USING (basket_id)
  JOIN loaded_history USING (ticker)
  WHERE target = 'prices' AND fetched_at <= known_at
  GROUP BY ALL
),
led AS (
  SELECT basket_id, report_month, run, ticker AS leader, return_pct, watermark
  FROM (
    SELECT *, (e.close / nullif(s.close - (
      SELECT coalesce(sum(value::DECIMAL(18, 6)), 0)::DOUBLE
      FROM loaded_history d
      WHERE target = 'dividends' AND d.ticker = p.ticker AND fetched_at <= known_at AND snap_date > s.date
        AND snap_date <= e.date
    ), 0) - 1) * 100 AS return_pct
    FROM periods p
  )
  WHERE return_pct IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY basket_id, report_month, run ORDER BY return_pct DESC, ordinal) = 1
),
two_runs AS (
  SELECT basket_id, report_month, 1::BIGINT AS run, leader, return_pct FROM report_catch_up_job
  UNION ALL
  SELECT basket_id, report_month, 2, leader, return_pct
  FROM stream_month_close
  ANTI JOIN report_log USING (basket_id, report_month)
  WHERE fired_at < '2024-05-16' AND leader IS NOT NULL
),
three_runs AS (
  FROM two_runs
  UNION ALL
  SELECT basket_id, report_month, run, leader, return_pct
  FROM led
  LEFT JOIN (
    SELECT basket_id, max(report_month) AS logged
    FROM (SELECT basket_id, report_month FROM report_log UNION ALL SELECT basket_id, report_month FROM two_runs)
    GROUP BY basket_id
  ) USING (basket_id)
  WHERE run = 3 AND coalesce(report_month > logged, report_month = date_trunc('month', watermark))
)
FROM three_runs
UNION ALL
SELECT basket_id, report_month, run, leader, return_pct
FROM led
ANTI JOIN three_runs USING (basket_id, report_month)
ANTI JOIN report_log USING (basket_id, report_month)
WHERE run = 4
