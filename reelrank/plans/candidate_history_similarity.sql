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
entries AS (
  SELECT mid, CAST(pos AS INTEGER) AS pos, e.mid AS nbr, e.score AS score
  FROM (SELECT mid, generate_subscripts(recs, 1) AS pos, unnest(recs) AS e FROM film_neighbours)
), edges AS (
  SELECT mid, nbr, arg_max(score, pos) AS sim FROM entries
  WHERE nbr IS NOT NULL AND score IS NOT NULL AND nbr <> mid GROUP BY mid, nbr
),
lists AS (
  SELECT uid, pos, CAST(p[1] AS BIGINT) AS mid, CAST(p[2] AS DOUBLE) AS score FROM (
    SELECT TRY_CAST(substr(list_key, 5) AS BIGINT) AS uid, pos,
           list_transform(string_split(entry, ':'), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS p
    FROM recent_lists WHERE regexp_full_match(list_key, 'uid:[+-]?[0-9]+')
  ) WHERE uid IS NOT NULL AND len(p) = 2 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
newest AS (
  SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, msg_offset DESC) = 1
),
rated AS (
  SELECT DISTINCT uid, mid FROM (
    SELECT uid, mid FROM film_ratings WHERE uid IN (SELECT uid FROM events)
    UNION ALL SELECT uid, mid FROM events)
),
cands AS (
  SELECT uid, cand, sim, CAST(r AS INTEGER) AS rank FROM (
    SELECT n.uid, e.nbr AS cand, e.sim,
           row_number() OVER (PARTITION BY n.uid ORDER BY e.sim DESC, e.nbr) AS r
    FROM newest n JOIN edges e ON e.mid = n.mid
    WHERE NOT EXISTS (SELECT 1 FROM rated x WHERE x.uid = n.uid AND x.mid = e.nbr)
  ) WHERE r <= 20
),
hist AS (
  SELECT uid, CAST(pos AS INTEGER) AS pos, mid, score FROM (
    SELECT uid, mid, score,
           row_number() OVER (PARTITION BY uid ORDER BY src, o1 DESC, o2 DESC) - 1 AS pos
    FROM (SELECT uid, 0 AS src, timestamp AS o1, msg_offset AS o2, mid, score FROM events
          UNION ALL
          SELECT uid, 1, -pos, 0, mid, score FROM lists WHERE uid IN (SELECT uid FROM events))
  ) WHERE pos < 20
),
pairs AS (
  SELECT c.uid, c.cand, h.pos, h.mid, h.score, coalesce(e.sim, 0.0) AS sim
  FROM cands c JOIN hist h ON c.uid = h.uid
  LEFT JOIN edges e ON e.mid = c.cand AND e.nbr = h.mid
)
SELECT uid, cand, pos, mid, score, sim FROM pairs
