WITH genres AS (
  SELECT DISTINCT mid, regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre
  FROM (SELECT mid, unnest(string_split(genres, '|')) AS g FROM films WHERE genres IS NOT NULL)
), per_film AS (
  SELECT mid, avg(score) AS score FROM film_ratings GROUP BY mid
), ranked AS (
  SELECT genre, g.mid, score,
         row_number() OVER (PARTITION BY genre ORDER BY score DESC, g.mid) AS r
  FROM genres g JOIN per_film p ON g.mid = p.mid WHERE genre <> ''
)
SELECT genre, list(struct_pack(mid := mid, score := score) ORDER BY score DESC, mid) AS recs
FROM ranked WHERE r <= 10 GROUP BY genre
