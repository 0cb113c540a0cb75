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
seeds AS (
  SELECT uid, list(struct_pack(mid := mid, score := score) ORDER BY pos) AS seed FROM (
    SELECT * FROM lists QUALIFY row_number() OVER (PARTITION BY uid ORDER BY pos) <= 20
  ) GROUP BY uid
),
ev_hist AS (
  SELECT v.*, list_reverse(list(struct_pack(mid := mid, score := score)) OVER (
           PARTITION BY uid ORDER BY timestamp, msg_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)) AS recent
  FROM events v
),
hist AS (
  SELECT h.msg_offset, CAST(i - 1 AS INTEGER) AS pos, items[i].mid AS mid, items[i].score AS score
  FROM (SELECT msg_offset, (list_concat(recent, coalesce(s.seed, [])))[1:20] AS items
        FROM ev_hist v LEFT JOIN seeds s ON s.uid = v.uid) h, range(1, len(h.items) + 1) t(i)
),
cands AS (
  SELECT * FROM (
    SELECT v.msg_offset, v.uid, e.nbr AS cand, e.sim,
           row_number() OVER (PARTITION BY v.msg_offset ORDER BY e.sim DESC, e.nbr) AS r
    FROM events v JOIN edges e ON e.mid = v.mid
    WHERE NOT EXISTS (SELECT 1 FROM film_ratings x WHERE x.uid = v.uid AND x.mid = e.nbr)
      AND NOT EXISTS (SELECT 1 FROM events y WHERE y.uid = v.uid AND y.mid = e.nbr
                      AND (y.timestamp < v.timestamp OR (y.timestamp = v.timestamp AND y.msg_offset <= v.msg_offset)))
  ) WHERE r <= 20
),
evidence AS (
  SELECT c.msg_offset, c.cand, h.score, e.sim * h.score AS weighted
  FROM cands c JOIN hist h ON c.msg_offset = h.msg_offset
  JOIN edges e ON e.mid = c.cand AND e.nbr = h.mid WHERE e.sim > 0.7
),
scores AS (
  SELECT msg_offset, cand,
         avg(weighted) + log10(greatest(count(*) FILTER (WHERE score > 3), 1))
                       - log10(greatest(count(*) FILTER (WHERE NOT score > 3), 1)) AS score
  FROM evidence GROUP BY msg_offset, cand
)
SELECT v.msg_offset, v.uid,
       coalesce(list(struct_pack(mid := s.cand, score := s.score) ORDER BY s.score DESC, s.cand)
                FILTER (WHERE s.cand IS NOT NULL), []) AS recs
FROM events v LEFT JOIN scores s ON s.msg_offset = v.msg_offset GROUP BY v.msg_offset, v.uid
