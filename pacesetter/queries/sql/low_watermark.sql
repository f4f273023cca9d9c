SELECT min(last_date) AS low_watermark, count(last_date) AS tickers,
       count(*) FILTER (last_date = (SELECT min(last_date) FROM last_date_per_ticker)) AS tickers_at_watermark,
       min(last_date) FILTER (ticker IN (SELECT ticker FROM scan_universe)) AS tracked_watermark
FROM last_date_per_ticker
