SELECT request_id, c.snap_date AS prior_date, c.close
FROM lookups l
ASOF LEFT JOIN counted_closes c ON c.ticker = l.ticker AND l.end_date > c.snap_date
