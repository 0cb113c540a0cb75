SELECT uid, mid, score, timestamp FROM film_ratings
