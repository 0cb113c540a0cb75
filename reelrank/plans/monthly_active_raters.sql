SELECT CAST(strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS INTEGER) AS yearmonth,
       count(DISTINCT uid) AS raters, count(*) AS ratings
FROM film_ratings GROUP BY 1
