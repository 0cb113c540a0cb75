WITH items AS (
  SELECT mid, 'language' AS attribute, unnest(string_split(language, '|')) AS item FROM films WHERE language IS NOT NULL
  UNION ALL SELECT mid, 'genre', unnest(string_split(genres, '|')) FROM films WHERE genres IS NOT NULL
  UNION ALL SELECT mid, 'director', unnest(string_split(director, '|')) FROM films WHERE director IS NOT NULL
  UNION ALL SELECT mid, 'actor', unnest(string_split(actors, '|')) FROM films WHERE actors IS NOT NULL
)
SELECT DISTINCT mid, attribute, regexp_replace(item, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value
FROM items WHERE regexp_replace(item, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
