SELECT request_id, count(d.amount) AS payments, sum(d.exact_amount)::DOUBLE AS total_amount
FROM lookups l
LEFT JOIN counted_dividends d ON d.ticker = l.ticker AND d.snap_date > l.start_date AND d.snap_date <= l.end_date
GROUP BY request_id
