SELECT r.uid, r.mid, r.score AS actual,
       list_dot_product(CAST(u.features AS DOUBLE[]), CAST(f.features AS DOUBLE[])) AS predicted
FROM film_ratings r
JOIN viewer_factors u ON r.uid = u.uid
JOIN film_factors f ON r.mid = f.mid
