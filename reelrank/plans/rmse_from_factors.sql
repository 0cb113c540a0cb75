SELECT count(*) AS n, sqrt(avg(power(r.score - list_dot_product(u.features, f.features), 2))) AS rmse
FROM film_ratings r
JOIN viewer_factors u ON r.uid = u.uid
JOIN film_factors f ON r.mid = f.mid
