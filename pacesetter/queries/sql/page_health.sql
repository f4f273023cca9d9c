SELECT p.fetched_at::DATE AS fetch_date,
       CASE WHEN ticker IS NULL THEN 'other_address'
            WHEN return_frac IS NOT NULL THEN 'readable'
            WHEN html LIKE '%trailingReturns%' THEN 'no_figure'
            WHEN html <> '' THEN 'no_marker'
            ELSE 'empty' END AS outcome,
       count(*) AS pages, count(*) / sum(count(*)) OVER (PARTITION BY fetch_date) AS share
FROM quote_pages p
JOIN extract_page_returns USING (fetch_id)
GROUP BY fetch_date, outcome
