SELECT basket_id, report_month, first(ticker ORDER BY return_pct DESC, ordinal) AS leader,
       max(return_pct) AS return_pct, count(*) AS contenders
FROM basket_entries
GROUP BY basket_id, report_month
