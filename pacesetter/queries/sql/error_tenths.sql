-- Each method's error against the published figure, in whole tenths of a percentage point.
SELECT *, round_even((return_pct - published_pct) * 10, 0) AS tenths
FROM return_method_grid
JOIN counted_published USING (ticker, month)
