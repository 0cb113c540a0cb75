WITH f AS (
  SELECT file_name, line_no, value,
         list_transform(string_split(regexp_replace(value, '\r$', ''), '^'),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS p
  FROM film_lines
)
SELECT file_name, line_no, CAST(p[1] AS BIGINT) AS mid, p[2] AS name, p[3] AS descri, p[4] AS timelong,
       p[5] AS shoot, p[6] AS issue, p[7] AS language, p[8] AS genres, p[9] AS director, p[10] AS actors
FROM f
WHERE len(p) >= 10 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
