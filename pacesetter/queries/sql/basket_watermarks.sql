-- The earliest of the last stored dates of each basket's tickers.
SELECT basket_id, min(last_date) AS watermark
FROM baskets
LEFT JOIN scan_universe USING (basket_id)
LEFT JOIN last_date_per_ticker USING (ticker)
GROUP BY basket_id
