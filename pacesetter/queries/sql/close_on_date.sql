SELECT request_id, s.close AS start_close, e.close AS end_close
FROM lookups l
LEFT JOIN counted_closes s ON s.ticker = l.ticker AND s.snap_date = l.start_date
LEFT JOIN counted_closes e ON e.ticker = l.ticker AND e.snap_date = l.end_date
