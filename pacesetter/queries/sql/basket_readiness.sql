WITH facts AS (
  SELECT u.*, first_date, last_date, (SELECT max(snap_date) FROM counted_closes) AS newest,
         len(list_filter(b.tickers, lambda other: other = u.ticker)) AS listings
  FROM scan_universe u
  JOIN baskets b USING (basket_id)
  LEFT JOIN (SELECT ticker, min(snap_date) AS first_date, max(snap_date) AS last_date
    FROM counted_closes GROUP BY ticker)
    USING (ticker)
)
SELECT basket_id, ticker, 'no_prices' AS problem FROM facts WHERE first_date IS NULL
UNION ALL
SELECT basket_id, ticker, 'short_history' FROM facts WHERE first_date >= date_trunc('month', newest) - INTERVAL 1 YEAR
UNION ALL
SELECT basket_id, ticker, 'stale' FROM facts WHERE last_date < newest - 7
UNION ALL
SELECT basket_id, ticker, 'undescribed' FROM facts WHERE NOT described
UNION ALL
SELECT basket_id, ticker, 'shared_symbol' FROM facts f
WHERE EXISTS (SELECT 1 FROM facts o WHERE o.basket_id = f.basket_id AND o.symbol = f.symbol AND o.ticker <> f.ticker)
UNION ALL
SELECT basket_id, ticker, 'repeated' FROM facts WHERE listings > 1
UNION ALL
SELECT basket_id, '', 'empty_basket' FROM baskets ANTI JOIN facts USING (basket_id)
