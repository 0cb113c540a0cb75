SELECT DISTINCT mid FROM film_ratings
