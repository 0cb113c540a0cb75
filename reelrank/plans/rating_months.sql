SELECT uid, mid, score, timestamp,
       CAST(strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS INTEGER) AS yearmonth
FROM film_ratings
