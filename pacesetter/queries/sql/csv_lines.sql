-- Every data line of the archived files, split into fields, with the first test that it fails.
WITH files AS (
  SELECT path, string_split(content, chr(10)) AS lines,
         CASE WHEN regexp_full_match(path, 'history/[^/]*(?i:[.]div[.]csv)') THEN 'dividends'
              WHEN regexp_full_match(path, 'history/[^/]*(?i:[.]csv)') THEN 'prices'
              WHEN regexp_full_match(path, 'published/[^/]*(?i:[.]csv)') THEN 'published' END AS kind
  FROM csv_files
),
numbered AS (
  SELECT path, kind, left(split_part(path, '/', 2), if(kind = 'dividends', -8, -4)) AS ticker,
         generate_subscripts(lines, 1) AS line_number, regexp_replace(unnest(lines), '\r$', '') AS line
  FROM files
  WHERE kind IS NOT NULL
),
split AS (
  SELECT *, list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                           lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS fields
  FROM numbered
  WHERE line_number > 1 AND line <> ''
),
dated AS (
  SELECT *,
         CASE WHEN kind = 'published'
              THEN if(regexp_full_match(fields[1], '\d{4}-\d\d'), try_strptime(fields[1], '%Y-%m'), NULL)
              WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') THEN try_strptime(fields[1], '%Y-%m-%d')
              WHEN regexp_full_match(fields[1], '\d{4}/\d\d/\d\d') THEN try_strptime(fields[1], '%Y/%m/%d')
              WHEN regexp_full_match(fields[1], '\d\d?/\d\d?/\d{4}') THEN try_strptime(fields[1], '%m/%d/%Y')
         END::DATE AS day
  FROM split
)
SELECT *,
       CASE WHEN len(fields) <> if(kind = 'prices', 7, 2) THEN 'field_count'
            WHEN day IS NULL THEN 'date'
            WHEN NOT list_bool_and(list_transform(fields[2:], lambda field, place: regexp_full_match(
              field, if(place = 6, '|null|[+-]?\d+', '|null|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')))) THEN 'number'
       END AS reason
FROM dated
