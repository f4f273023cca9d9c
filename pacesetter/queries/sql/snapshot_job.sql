SELECT basket_id, pulled_at, count(*) FILTER (changed) AS changed_tickers, sum(logged + 1)::BIGINT AS log_rows,
       if(bool_or(changed), first(ticker ORDER BY return_frac DESC, ordinal), NULL) AS leader,
       if(bool_or(changed), first(symbol ORDER BY return_frac DESC, ordinal) || ' has the highest returns',
         NULL) AS subject
FROM (SELECT *, (SELECT count(*) FROM return_snapshots s WHERE s.ticker = p.ticker) AS logged FROM stamp_snapshot p)
JOIN snapshot_changed USING (ticker)
JOIN scan_universe USING (ticker)
GROUP BY basket_id, pulled_at
