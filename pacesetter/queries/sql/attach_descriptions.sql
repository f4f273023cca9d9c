SELECT basket_id, report_month, ticker, symbol, description, return_pct FROM basket_entries WHERE described
