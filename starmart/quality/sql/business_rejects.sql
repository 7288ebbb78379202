SELECT business_id,
       concat_ws(',',
           if(address IS NULL, 'address', NULL), if(categories IS NULL, 'categories', NULL),
           if(city IS NULL, 'city', NULL), if(hours IS NULL, 'hours', NULL),
           if(latitude IS NULL, 'latitude', NULL), if(longitude IS NULL, 'longitude', NULL),
           if(name IS NULL, 'name', NULL), if(postal_code IS NULL, 'postal_code', NULL),
           if(review_count IS NULL, 'review_count', NULL), if(stars IS NULL, 'stars', NULL),
           if(state IS NULL, 'state', NULL)
       ) AS null_columns,
       coalesce(regexp_full_match(categories, ' *None *(, *None *)*'), true) AS no_category,
       (SELECT count(*) FROM unique_reviews r WHERE r.business_id = b.business_id) AS lost_reviews
FROM (SELECT DISTINCT * FROM businesses) b
ANTI JOIN kept USING (business_id)
