WITH distances AS (
    SELECT DISTINCT a.business_id, b.business_id AS other_id, b.stars,
           2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
           ))) AS metres
    FROM listings a JOIN listings b ON a.category_name = b.category_name AND a.business_id <> b.business_id
)
SELECT business_id, count(other_id) AS competitors, avg(d.stars) AS competitor_stars,
       first(other_id ORDER BY metres, other_id) AS nearest_id, min(metres) AS nearest_metres
FROM kept LEFT JOIN (SELECT * FROM distances WHERE metres <= 500) d USING (business_id)
GROUP BY business_id
