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
),
users AS (
  SELECT uid, features FROM viewer_factors WHERE uid IN (SELECT uid FROM film_ratings)
), films AS (
  SELECT mid, features FROM film_factors WHERE mid IN (SELECT mid FROM film_ratings)
), scored AS (
  SELECT u.uid, f.mid, list_dot_product(u.features, f.features) AS score FROM users u, films f
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS r FROM scored WHERE score > 0
), liked AS (
  SELECT DISTINCT uid, mid FROM events WHERE score > 3 AND uid IN (SELECT uid FROM ranked)
), listed AS (
  SELECT r.uid, r.r, l.mid IS NOT NULL AS hit FROM ranked r LEFT JOIN liked l ON l.uid = r.uid AND l.mid = r.mid
  WHERE r.r <= 10 AND r.uid IN (SELECT uid FROM liked)
)
SELECT CAST(k AS INTEGER) AS k, (SELECT count(DISTINCT uid) FROM liked) AS users,
       (SELECT count(*) FROM listed WHERE hit AND r <= k) AS hits,
       (SELECT count(*) FROM listed WHERE hit AND r <= k) / nullif((SELECT count(*) FROM listed WHERE r <= k), 0) AS precision,
       (SELECT count(*) FROM listed WHERE hit AND r <= k) / nullif((SELECT count(*) FROM liked), 0) AS recall
FROM range(1, 11) t(k)
