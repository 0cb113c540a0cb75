WITH parts AS (
  SELECT 'film' AS source, file_name, line_no, value, 10 AS need,
         list_transform(string_split(regexp_replace(value, '\r$', ''), '^'),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS p
  FROM film_lines
  UNION ALL
  SELECT 'rating', file_name, line_no, value, 4,
         list_transform(string_split(regexp_replace(value, '\r$', ''), ','),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
  FROM rating_lines
  UNION ALL
  SELECT 'tag', file_name, line_no, value, 4,
         list_transform(string_split(regexp_replace(value, '\r$', ''), ','),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
  FROM tag_lines
), checked AS (
  SELECT *,
    CASE WHEN len(p) < need THEN 'fields'
         WHEN NOT (regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL) THEN 'number'
         WHEN source <> 'film' AND NOT (regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL) THEN 'number'
         WHEN source <> 'film' AND NOT (regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL) THEN 'number'
         WHEN source = 'rating' AND NOT regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'number'
    END AS reason
  FROM parts
)
SELECT source, file_name, line_no, value, reason FROM checked WHERE reason IS NOT NULL
