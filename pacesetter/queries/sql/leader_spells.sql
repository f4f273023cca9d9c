SELECT * EXCLUDE (island), lag(leader) OVER (PARTITION BY basket_id ORDER BY first_month) AS previous_leader
FROM (
  SELECT basket_id, min(report_month) AS first_month, max(report_month) AS last_month, leader, count(*) AS months,
         island
  FROM (
    SELECT *, year(report_month) * 12 + month(report_month)
              - row_number() OVER (PARTITION BY basket_id, leader ORDER BY report_month) AS island
    FROM basket_leader
  )
  GROUP BY ALL
)
