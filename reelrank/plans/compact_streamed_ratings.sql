WITH events AS (
  SELECT DISTINCT msg_offset, uid, mid, score, timestamp, ingest_ts FROM (
    SELECT msg_offset, ingest_ts, p,
           CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS uid,
           CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS mid,
           CASE WHEN regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(p[3] AS DOUBLE) END AS score,
           CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS timestamp
    FROM (SELECT msg_offset, ingest_ts,
                 list_transform(string_split(regexp_replace(value, '\r$', ''), '|'), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS p
          FROM rating_feed WHERE value IS NOT NULL)
  ) WHERE len(p) >= 4 AND uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND timestamp IS NOT NULL
)
SELECT msg_offset, uid, mid, score, timestamp, ingest_ts FROM events
