SELECT ticker, c.return_frac AS current_frac, l.return_frac AS logged_frac, l.pulled_at AS logged_at,
       l.return_frac IS NULL OR l.return_frac <> c.return_frac AS changed
FROM current_quotes c
LEFT JOIN latest_snapshot l USING (ticker)
