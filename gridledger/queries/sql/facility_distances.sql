-- The distance from each located facility to those nearby, and from fossil ones to renewable ones.
SELECT a.place, b.place AS other,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS km
FROM located_facilities AS a
JOIN located_facilities AS b
    ON a.place <> b.place
   AND (abs(a.latitude - b.latitude) < 0.1 OR (a.is_fossil AND b.is_renewable))
