SELECT r.uid, r.mid, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(f.features AS DOUBLE[])) AS prediction
FROM (SELECT DISTINCT uid, mid FROM film_ratings) r
JOIN viewer_factors u ON r.uid = u.uid
JOIN film_factors f ON r.mid = f.mid
