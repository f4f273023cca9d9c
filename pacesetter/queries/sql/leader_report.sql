WITH cells AS (
  SELECT basket_id, report_month, rank,
         symbol.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') AS symbol,
         regexp_replace(printf('%.2f', rounded_pct), '0$', '') AS figure,
         description.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') AS description
  FROM leaderboard
),
columns_shown AS (
  SELECT basket_id, report_month, count(*) AS listed,
         string_agg(concat('<th>', symbol, '</th>'), '' ORDER BY rank) AS symbols,
         string_agg(concat('<td>', figure, '</td>'), '' ORDER BY rank) AS figures,
         string_agg(concat('<td>', description, '</td>'), '' ORDER BY rank) AS descriptions
  FROM cells
  GROUP BY ALL
),
named AS (
  SELECT basket_id, report_month, regexp_replace(leader, '[.][A-Za-z]+$', '') AS symbol,
         regexp_replace(printf('%.2f', round_even(return_pct * 100, 0) / 100 + 0), '0$', '') AS figure
  FROM basket_leader
)
SELECT basket_id, report_month, symbol || ' has the highest returns' AS subject,
       '<h3>Today''s leader is ' || symbol || ' at ' || figure || '.</h3>' AS heading,
       coalesce(listed, 0) AS listed,
       concat(heading, '<br />Summary:<br /><table border="1"><thead><tr><th></th>', symbols,
              '</tr></thead><tbody><tr><th>YTD</th>', figures, '</tr><tr><th>Desc</th>', descriptions,
              '</tr></tbody></table>') AS body
FROM named
LEFT JOIN columns_shown USING (basket_id, report_month)
