WITH rl AS (
  SELECT file_name, line_no, value,
         list_transform(string_split(regexp_replace(value, '\r$', ''), ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS p
  FROM rating_lines
), rating_rows AS (
  SELECT DISTINCT file_name, line_no, CAST(p[1] AS BIGINT) AS uid, CAST(p[2] AS BIGINT) AS mid,
         CAST(p[3] AS DOUBLE) AS score, CAST(p[4] AS BIGINT) AS timestamp FROM rl
  WHERE len(p) >= 4 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
)
SELECT uid, mid, score, timestamp FROM film_ratings
UNION ALL
SELECT uid, mid, score, timestamp FROM rating_rows
