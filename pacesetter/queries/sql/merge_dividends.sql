SELECT * FROM dividends
UNION ALL
SELECT ticker, snap_date, min(amount)
FROM load_dividends
ANTI JOIN dividends USING (ticker, snap_date)
WHERE snap_date IS NOT NULL
GROUP BY ticker, snap_date
