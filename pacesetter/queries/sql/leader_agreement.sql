SELECT basket_id, report_month, count(*) AS contenders,
       first(ticker ORDER BY return_pct DESC, ordinal) AS computed_leader,
       first(ticker ORDER BY quoted_pct DESC, ordinal) AS quoted_leader,
       computed_leader = quoted_leader AS agree,
       max(quoted_pct) - first(quoted_pct ORDER BY return_pct DESC, ordinal) AS shortfall_pct
FROM scan_universe
JOIN computed_vs_quoted USING (ticker)
GROUP BY basket_id, report_month
