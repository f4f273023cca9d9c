SELECT ticker, snap_date, problem, amount, previous_close
FROM (
  SELECT d.ticker, d.snap_date, d.amount, c.close AS previous_close,
         unnest(['conflicting', 'nonpositive', 'outsized', 'no_close_that_day']) AS problem,
         unnest([amounts > 1, d.amount <= 0, c.close > 0 AND d.amount >= c.close / 4, own.close IS NULL]) AS applies
  FROM (
    SELECT ticker, snap_date, min(amount) AS amount, count(DISTINCT amount) AS amounts
    FROM dividends
    WHERE snap_date IS NOT NULL AND isfinite(amount)
    GROUP BY ticker, snap_date
  ) d
  ASOF LEFT JOIN counted_closes c ON c.ticker = d.ticker AND d.snap_date > c.snap_date
  LEFT JOIN counted_closes own ON own.ticker = d.ticker AND own.snap_date = d.snap_date
)
WHERE applies
