SELECT fetch_id, if(name <> '' AND url = 'https://quotes.example/' || name || '?p=' || name, name, NULL) AS ticker,
       fetched_at,
       CASE WHEN json_type(object, '$.oneYear.raw') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(object, '$.oneYear.raw') AS DOUBLE) END AS return_frac
FROM (
  SELECT *, right(url, (length(url) - length('https://quotes.example/?p=')) // 2) AS name,
         if(contains(rest, '}}'), try_cast(left(rest, strpos(rest, '}}') + 1) AS JSON), NULL) AS object
  FROM (
    SELECT *, substr(html, nullif(strpos(html, 'trailingReturns'), 0) + length('trailingReturns') + 2) AS rest
    FROM quote_pages
  )
)
