SELECT basket_id, ticker, ordinal, symbol, coalesce(len(matches), 0) > 0 AS described,
       matches[-1].description AS description
FROM (
  SELECT basket_id, ticker, list_position(tickers, ticker)::BIGINT - 1 AS ordinal,
         regexp_replace(ticker, '[.][A-Za-z]+$', '') AS symbol,
         list_filter(mapping, lambda entry: entry.symbol = regexp_replace(ticker, '[.][A-Za-z]+$', '')) AS matches
  FROM (SELECT *, unnest(list_distinct(tickers)) AS ticker FROM baskets)
)
