SELECT basket_id, report_month, field, count(*) AS width, string_agg(cell, '|' ORDER BY rank) AS cells
FROM (
  SELECT basket_id, report_month, rank, unnest(['Symbol', 'YTD', 'Desc']) AS field,
         unnest([symbol, printf('%.2f', rounded_pct), coalesce(description, '')]) AS cell
  FROM leaderboard
)
GROUP BY ALL
