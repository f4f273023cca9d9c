SELECT request_id, count(d.amount) AS payments, coalesce(sum(d.exact_amount), 0)::DOUBLE AS total_amount
FROM lookups l
LEFT JOIN counted_dividends d ON d.ticker = l.ticker AND d.snap_date BETWEEN l.start_date AND l.end_date
GROUP BY request_id
