-- The lowest finite amount of each ticker and day, also as a decimal for exact sums.
SELECT ticker, snap_date, min(amount) AS amount, min(amount)::DECIMAL(18, 6) AS exact_amount
FROM dividends
WHERE snap_date IS NOT NULL AND isfinite(amount)
GROUP BY ticker, snap_date
