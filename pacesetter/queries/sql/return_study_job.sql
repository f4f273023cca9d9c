WITH bars AS (
  SELECT ticker, date_trunc('month', snap_date) AS month, {'date': snap_date, 'close': close, 'adj': close_adj} AS bar
  FROM scan_price_csv
  WHERE isfinite(close)
  QUALIFY row_number() OVER (PARTITION BY ticker, snap_date ORDER BY close, close_adj) = 1
),
payouts AS (SELECT ticker, snap_date, min(amount) AS amount FROM scan_dividend_csv WHERE isfinite(amount) GROUP BY ALL),
figures AS (
  SELECT ticker, month, min(published_pct) AS published_pct
  FROM scan_published_returns WHERE isfinite(published_pct) GROUP BY ALL
),
periods AS (
  SELECT p.ticker, p.month, p.published_pct, max(bar) FILTER (b.month = p.month) AS e,
         unnest(['same_first_last', 'same_last_last', 'next_first_last']) AS convention,
         unnest([min(bar) FILTER (b.month = p.month - INTERVAL 1 YEAR),
           max(bar) FILTER (b.month = p.month - INTERVAL 1 YEAR),
                 min(bar) FILTER (b.month > p.month - INTERVAL 1 YEAR)]) AS s
  FROM figures p
  JOIN bars b USING (ticker)
  GROUP BY p.ticker, p.month, p.published_pct
),
computed AS (
  SELECT ticker, month, convention, unnest(['close', 'close_adj', 'close_dividends']) AS basis,
         (unnest([e.close / nullif(s.close, 0), e.adj / nullif(s.adj, 0),
           e.close / nullif(s.close - paid, 0)]) - 1) * 100
           AS return_pct,
         published_pct
  FROM (
    SELECT *, (SELECT coalesce(sum(amount::DECIMAL(18, 6)), 0)::DOUBLE FROM payouts d
               WHERE d.ticker = p.ticker AND snap_date BETWEEN s.date AND e.date) AS paid
    FROM periods p
    WHERE s IS NOT NULL AND e IS NOT NULL
  )
)
SELECT *, round_even((return_pct - published_pct) * 10, 0) / 10 AS error FROM computed
