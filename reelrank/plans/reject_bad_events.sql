WITH decoded AS (
  SELECT DISTINCT msg_offset, value, ingest_ts, p,
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS uid,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS mid,
         CASE WHEN regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(p[3] AS DOUBLE) END AS score,
         CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS timestamp
  FROM (SELECT msg_offset, value, ingest_ts,
               list_transform(string_split(regexp_replace(value, '\r$', ''), '|'), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS p
        FROM rating_feed)
)
SELECT msg_offset, value, ingest_ts,
       CASE WHEN value IS NULL THEN 'null' WHEN len(p) < 4 THEN 'fields' ELSE 'number' END AS reason
FROM decoded
WHERE value IS NULL OR len(p) < 4 OR uid IS NULL OR mid IS NULL OR score IS NULL OR timestamp IS NULL
