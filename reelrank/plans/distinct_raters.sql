SELECT DISTINCT uid FROM film_ratings
