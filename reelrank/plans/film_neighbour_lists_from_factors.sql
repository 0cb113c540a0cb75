WITH v AS (
  SELECT mid, features, sqrt(list_dot_product(features, features)) AS norm FROM film_factors
), pairs AS (
  SELECT * FROM (
    SELECT a.mid, b.mid AS nbr, list_dot_product(a.features, b.features) / (a.norm * b.norm) AS sim
    FROM v a JOIN v b ON a.mid <> b.mid
    WHERE a.norm > 0 AND b.norm > 0
  ) WHERE sim > 0.6
)
SELECT mid, list(struct_pack(mid := nbr, score := sim) ORDER BY sim DESC, nbr) AS recs
FROM pairs GROUP BY mid
