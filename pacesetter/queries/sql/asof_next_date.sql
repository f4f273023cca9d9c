SELECT request_id, c.snap_date AS next_date, c.close
FROM lookups l
ASOF LEFT JOIN counted_closes c ON c.ticker = l.ticker AND last_day(l.start_date) < c.snap_date
