SELECT ticker, max(snap_date) AS last_date, (SELECT max(snap_date) FROM prices) - max(snap_date) AS days_behind
FROM prices
GROUP BY ticker
