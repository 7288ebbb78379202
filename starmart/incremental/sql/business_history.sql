WITH observations AS (
    SELECT business_id, name, address, stars, delivered_at AS valid_from
    FROM line_records
    WHERE business_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY business_id, delivered_at)
    UNION ALL
    SELECT DISTINCT business_id, name, address, stars, NULL FROM businesses
), changes AS (
    SELECT *
    FROM observations
    QUALIFY (name, address, stars) IS DISTINCT FROM
        lag((name, address, stars)) OVER (PARTITION BY business_id ORDER BY valid_from NULLS FIRST)
)
SELECT business_id, (row_number() OVER history)::INT AS version, name, address, stars, valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY business_id ORDER BY valid_from NULLS FIRST)
