SELECT left(name, if(is_dividend, -8, -4)) AS ticker, min(name) FILTER (NOT is_dividend) AS price_file,
       min(name) FILTER (is_dividend) AS dividend_file, count(*) AS file_count
FROM (
  SELECT split_part(path, '/', 2) AS name, path ILIKE '%.div.csv' AS is_dividend
  FROM csv_files
  WHERE path LIKE 'history/%' AND path NOT LIKE '%/%/%' AND path ILIKE '%.csv'
)
GROUP BY ALL
