WITH users AS (
  SELECT uid, features FROM viewer_factors WHERE uid IN (SELECT uid FROM film_ratings)
), films AS (
  SELECT mid, features FROM film_factors WHERE mid IN (SELECT mid FROM film_ratings)
), scored AS (
  SELECT u.uid, f.mid, list_dot_product(u.features, f.features) AS score FROM users u, films f
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS r FROM scored WHERE score > 0
)
SELECT uid, list(struct_pack(mid := mid, score := score) ORDER BY score DESC, mid) AS recs
FROM ranked WHERE r <= 10 GROUP BY uid
