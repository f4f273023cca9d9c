SELECT basket_id, report_month, count(DISTINCT sent_at) AS sendings, if(sendings = 0, 'lost', 'repeated') AS problem
FROM (
  SELECT basket_id,
         unnest(generate_series(min(report_month), max(report_month), INTERVAL 1 MONTH))::DATE AS report_month
  FROM report_log
  GROUP BY basket_id
)
LEFT JOIN report_log USING (basket_id, report_month)
GROUP BY basket_id, report_month
HAVING sendings <> 1
