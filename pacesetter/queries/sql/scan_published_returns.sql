SELECT ticker, day AS month, try_cast(fields[2] AS DOUBLE) AS published_pct
FROM csv_lines
WHERE kind = 'published' AND reason IS NULL
