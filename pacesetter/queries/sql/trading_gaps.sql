WITH days AS (
  SELECT ticker, regexp_extract(ticker, '[.][A-Za-z]+$') AS exchange, snap_date,
         lead(snap_date) OVER (PARTITION BY ticker ORDER BY snap_date) AS next_seen
  FROM counted_closes
)
SELECT d.ticker, d.snap_date AS last_seen, d.next_seen, count(*) AS missed_days,
       greatest(date_diff('month', d.snap_date, d.next_seen) - 1, 0) AS empty_months
FROM days d
JOIN (SELECT DISTINCT exchange, snap_date FROM days) o
  ON o.exchange = d.exchange AND o.snap_date > d.snap_date AND o.snap_date < d.next_seen
GROUP BY d.ticker, d.snap_date, d.next_seen
