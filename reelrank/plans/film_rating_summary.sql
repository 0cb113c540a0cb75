SELECT mid, count(*) AS ratings, count(DISTINCT uid) AS raters, avg(score) AS avg_score,
       min(score) AS min_score, max(score) AS max_score, stddev_samp(score) AS stddev_score,
       min(timestamp) AS first_rated, max(timestamp) AS last_rated
FROM film_ratings GROUP BY mid
