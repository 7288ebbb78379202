WITH delivered AS (
    SELECT business_id, struct_pack(address, city, state, postal_code) AS place
    FROM line_records
    WHERE business_id || address || city || state || postal_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY delivered_at DESC, line_id DESC) = 1
), stored AS (
    SELECT business_id, business_key, struct_pack(address, city, state, postal_code) AS place FROM kept
)
SELECT coalesce(
           business_key,
           (SELECT count(*) FROM stored) + row_number() OVER (PARTITION BY business_key ORDER BY business_id)
       ) AS location_id,
       business_key AS start_location_id, business_id, unnest(coalesce(d.place, s.place)),
       CASE WHEN business_key IS NULL THEN 'inserted' WHEN d.place <> s.place THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored s FULL JOIN delivered d USING (business_id)
