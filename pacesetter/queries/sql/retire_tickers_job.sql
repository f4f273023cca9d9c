WITH tickers AS (
  SELECT ticker, ticker NOT IN (SELECT ticker FROM scan_universe) AS retired, count(*) FILTER (is_price) AS bars,
         count(*) FILTER (NOT is_price) AS payouts, max(snap_date) FILTER (is_price) AS last_date
  FROM (SELECT ticker, snap_date, true AS is_price FROM prices UNION ALL SELECT ticker, snap_date, false FROM dividends)
  GROUP BY ticker
),
compared AS (SELECT *, (SELECT min(last_date) FROM tickers WHERE NOT retired) - last_date AS behind FROM tickers)
SELECT ticker, retired, if(retired, 0, bars) AS live_prices, if(retired, 0, payouts) AS live_dividends,
       if(retired, bars, 0) AS archived_prices, if(retired, payouts, 0) AS archived_dividends, last_date,
       if(behind < 0, 0, behind) AS held_back_days
FROM compared
