WITH lists AS (
  SELECT uid, pos, CAST(p[1] AS BIGINT) AS mid, CAST(p[2] AS DOUBLE) AS score FROM (
    SELECT TRY_CAST(substr(list_key, 5) AS BIGINT) AS uid, pos,
           list_transform(string_split(entry, ':'), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS p
    FROM recent_lists WHERE regexp_full_match(list_key, 'uid:[+-]?[0-9]+')
  ) WHERE uid IS NOT NULL AND len(p) = 2 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)
SELECT uid, pos, mid, score FROM lists
