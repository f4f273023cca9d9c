SELECT ticker, day AS snap_date, try_cast(fields[2] AS DOUBLE) AS open, try_cast(fields[3] AS DOUBLE) AS high,
       try_cast(fields[4] AS DOUBLE) AS low, try_cast(fields[5] AS DOUBLE) AS close,
       try_cast(fields[6] AS DOUBLE) AS close_adj, try_cast(fields[7] AS BIGINT) AS volume
FROM csv_lines
WHERE kind = 'prices' AND reason IS NULL
