WITH entries AS (
  SELECT mid, CAST(pos AS INTEGER) AS pos, e.mid AS nbr, e.score AS score
  FROM (SELECT mid, generate_subscripts(recs, 1) AS pos, unnest(recs) AS e FROM film_neighbours)
), edges AS (
  SELECT mid, nbr, arg_max(score, pos) AS sim FROM entries
  WHERE nbr IS NOT NULL AND score IS NOT NULL AND nbr <> mid GROUP BY mid, nbr
)
SELECT mid, nbr, sim FROM edges
