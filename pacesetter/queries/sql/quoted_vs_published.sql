SELECT *, CASE WHEN quoted_frac IS NULL THEN 'unquoted' WHEN gap_bp = 0 THEN 'agree' ELSE 'differ' END AS status
FROM (
  SELECT p.ticker, p.month, p.published_pct, arg_max(return_frac, pulled_at) AS quoted_frac,
         round_even(quoted_frac * 10000 - p.published_pct * 100, 0)::BIGINT AS gap_bp
  FROM counted_published p
  LEFT JOIN counted_snapshots s ON s.ticker = p.ticker AND date_trunc('month', pulled_at) = last_day(p.month) + 1
  GROUP BY p.ticker, p.month, p.published_pct
)
