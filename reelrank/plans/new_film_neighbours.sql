WITH attributes AS (
WITH items AS (
  SELECT mid, 'language' AS attribute, unnest(string_split(language, '|')) AS item FROM films WHERE language IS NOT NULL
  UNION ALL SELECT mid, 'genre', unnest(string_split(genres, '|')) FROM films WHERE genres IS NOT NULL
  UNION ALL SELECT mid, 'director', unnest(string_split(director, '|')) FROM films WHERE director IS NOT NULL
  UNION ALL SELECT mid, 'actor', unnest(string_split(actors, '|')) FROM films WHERE actors IS NOT NULL
)
SELECT DISTINCT mid, attribute, regexp_replace(item, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value
FROM items WHERE regexp_replace(item, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
), terms AS (
  SELECT mid, attribute AS kind, lower(value) AS term FROM attributes
  UNION
  SELECT mid, 'tag', lower(regexp_replace(tag, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) FROM film_tags
  WHERE tag IS NOT NULL AND regexp_replace(tag, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND mid IN (SELECT mid FROM films)
), weights AS (
  SELECT kind, term, ln((SELECT count(*) FROM films) / count(*)) AS weight FROM terms GROUP BY ALL
), weighted AS (
  SELECT t.*, w.weight, t.mid IN (SELECT mid FROM film_factors WHERE list_dot_product(features, features) > 0) AS known
  FROM terms t JOIN weights w USING (kind, term)
), norms AS (
  SELECT mid, sqrt(sum(weight * weight)) AS norm FROM weighted GROUP BY mid
), scored AS (
  SELECT a.mid, b.mid AS nbr, round(sum(a.weight * a.weight) / (any_value(x.norm) * any_value(y.norm)), 6) AS score
  FROM weighted a JOIN weighted b ON a.kind = b.kind AND a.term = b.term AND NOT a.known AND b.known
  JOIN norms x ON x.mid = a.mid JOIN norms y ON y.mid = b.mid
  WHERE x.norm > 0 AND y.norm > 0 GROUP BY a.mid, b.mid
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY score DESC, nbr) AS r FROM scored WHERE score > 0
)
SELECT mid, list(struct_pack(mid := nbr, score := score) ORDER BY score DESC, nbr) AS recs FROM ranked WHERE r <= 10 GROUP BY mid
