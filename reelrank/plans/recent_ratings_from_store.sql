SELECT uid, CAST(pos AS INTEGER) AS pos, mid, score FROM (
  SELECT uid, mid, score, row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, mid DESC, score DESC) - 1 AS pos
  FROM film_ratings
) WHERE pos < 20
