SELECT DISTINCT business_id, category_name
FROM complete_businesses, unnest(string_split(categories, ',')) AS pieces (category_name)
WHERE category_name <> 'None'
