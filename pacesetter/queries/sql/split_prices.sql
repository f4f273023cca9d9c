SELECT ticker, snap_date, printf('%.2f', COLUMNS(['open', 'high', 'low', 'close', 'close_adj']))::DOUBLE + 0 AS "\0",
       volume, fetched_at
FROM market_feed
