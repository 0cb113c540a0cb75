SELECT f.*, t.tags
FROM films f
LEFT JOIN (SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags
           FROM film_tags WHERE tag IS NOT NULL GROUP BY mid) t ON f.mid = t.mid
