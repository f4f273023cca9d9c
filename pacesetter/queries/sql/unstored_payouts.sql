-- The feed's first offer for every payout that isn't stored.
SELECT *
FROM split_dividends
ANTI JOIN dividends USING (ticker, snap_date)
QUALIFY row_number() OVER (PARTITION BY ticker, snap_date ORDER BY fetched_at, amount) = 1
