SELECT * EXCLUDE (lookback_months) FROM lookback_returns WHERE lookback_months = 12
