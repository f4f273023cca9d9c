SELECT convention, basis, count(*) AS cases, avg(abs(tenths)) / 10 AS mean_abs_error,
       median(abs(tenths)) / 10 AS median_abs_error, count(*) FILTER (tenths = 0) AS exact_hits,
       rank() OVER (ORDER BY sum(abs(tenths))) AS rank
FROM (SELECT * FROM error_tenths QUALIFY count(tenths) OVER (PARTITION BY ticker, month) = 9)
GROUP BY convention, basis
