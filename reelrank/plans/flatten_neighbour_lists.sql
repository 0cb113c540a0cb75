WITH entries AS (
  SELECT mid, CAST(pos AS INTEGER) AS pos, e.mid AS nbr, e.score AS score
  FROM (SELECT mid, generate_subscripts(recs, 1) AS pos, unnest(recs) AS e FROM film_neighbours)
)
SELECT mid, pos, nbr, score FROM entries
