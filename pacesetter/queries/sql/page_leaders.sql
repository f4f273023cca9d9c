-- The report on quoted returns for each basket, without its body.
SELECT basket_id, first(ticker ORDER BY q.return_frac DESC, ordinal) AS leader, max(q.return_frac) AS return_frac,
       first(symbol ORDER BY q.return_frac DESC, ordinal) || ' has the highest returns' AS subject,
       coalesce(string_agg(ticker, ',' ORDER BY q.return_frac DESC, ordinal) FILTER (described), '') AS ranking
FROM scan_universe
JOIN current_quotes q USING (ticker)
GROUP BY basket_id
