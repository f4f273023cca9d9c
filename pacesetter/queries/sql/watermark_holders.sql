WITH reached AS (SELECT basket_id, ticker, last_date FROM scan_universe JOIN last_date_per_ticker USING (ticker))
SELECT w.basket_id, slow.ticker, watermark, min(other.last_date) AS next_watermark,
       date_diff('month', watermark, next_watermark) AS reports_held
FROM basket_watermarks w
JOIN reached slow ON slow.basket_id = w.basket_id AND slow.last_date = watermark
JOIN reached other ON other.basket_id = w.basket_id AND other.last_date > watermark
GROUP BY w.basket_id, slow.ticker, watermark
