SELECT ticker, month, basis, published_pct,
       any_value(tenths / 10) FILTER (convention = 'same_first_last') AS same_first_last_err,
       any_value(tenths / 10) FILTER (convention = 'same_last_last') AS same_last_last_err,
       any_value(tenths / 10) FILTER (convention = 'next_first_last') AS next_first_last_err
FROM error_tenths
GROUP BY ALL
