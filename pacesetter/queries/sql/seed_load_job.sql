SELECT 'prices' AS target, *
FROM scan_price_csv
ANTI JOIN prices USING (ticker, snap_date)
QUALIFY row_number() OVER (PARTITION BY ticker, snap_date ORDER BY open, high, low, close, close_adj, volume) = 1
UNION ALL BY NAME
SELECT 'dividends' AS target, ticker, snap_date, min(amount) AS amount
FROM scan_dividend_csv
ANTI JOIN dividends USING (ticker, snap_date)
GROUP BY ticker, snap_date
