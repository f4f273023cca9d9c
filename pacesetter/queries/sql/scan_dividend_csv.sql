SELECT ticker, day AS snap_date, try_cast(fields[2] AS DOUBLE) AS amount
FROM csv_lines
WHERE kind = 'dividends' AND reason IS NULL
