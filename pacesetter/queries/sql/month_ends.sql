-- Each ticker's last close within every month.
SELECT ticker, date_trunc('month', snap_date)::DATE AS month, max(snap_date) AS last_date,
       arg_max(close, snap_date) AS close
FROM counted_closes
GROUP BY ALL
