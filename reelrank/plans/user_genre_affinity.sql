WITH genres AS (
  SELECT DISTINCT mid, regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre
  FROM (SELECT mid, unnest(string_split(genres, '|')) AS g FROM films WHERE genres IS NOT NULL)
), users AS (
  SELECT uid, avg(score) AS user_avg FROM film_ratings GROUP BY uid
), liked AS (
  SELECT uid, genre, count(*) AS count, avg(score) AS avg FROM film_ratings JOIN genres USING (mid) WHERE genre <> '' GROUP BY uid, genre
)
SELECT uid, genre, count, avg, user_avg FROM liked JOIN users USING (uid) WHERE avg > user_avg + 1e-9
