SELECT ticker, snap_date, printf('%.2f', dividend)::DOUBLE AS amount, fetched_at
FROM market_feed
WHERE dividend > 0 AND NOT isnan(dividend)
