WITH fl AS (
  SELECT file_name, line_no, value,
         list_transform(string_split(regexp_replace(value, '\r$', ''), '^'), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS p
  FROM film_lines
), film_rows AS (
  SELECT file_name, line_no, CAST(p[1] AS BIGINT) AS mid, p[2] AS name, p[3] AS descri, p[4] AS timelong,
         p[5] AS shoot, p[6] AS issue, p[7] AS language, p[8] AS genres, p[9] AS director, p[10] AS actors
  FROM fl WHERE len(p) >= 10 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
), latest AS (
  SELECT * EXCLUDE (file_name, line_no) FROM film_rows
  QUALIFY row_number() OVER (PARTITION BY mid ORDER BY file_name DESC, line_no DESC) = 1
),
tl AS (
  SELECT file_name, line_no, value,
         list_transform(string_split(regexp_replace(value, '\r$', ''), ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS p
  FROM tag_lines
), tag_rows AS (
  SELECT CAST(p[2] AS BIGINT) AS mid, p[3] AS tag FROM tl
  WHERE len(p) >= 4 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
)
SELECT l.*, t.tags FROM latest l
LEFT JOIN (SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags FROM tag_rows GROUP BY mid) t ON t.mid = l.mid
