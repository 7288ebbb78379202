-- Odd steps fit the businesses' biases and even steps the users'; step 19 is the tenth fit of businesses.
WITH RECURSIVE rated AS (
    SELECT business_id, user_id, stars, avg(stars) OVER () AS overall
    FROM unique_reviews
    WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND stars IS NOT NULL
), sides AS (
    SELECT 0 AS parity, user_id AS given_id, business_id AS fitted_id, stars - overall AS excess FROM rated
    UNION ALL
    SELECT 1, business_id, user_id, stars - overall FROM rated
), biases (step, id, bias) AS (
    SELECT DISTINCT 0, user_id, 0::DOUBLE FROM rated
    UNION ALL
    SELECT step + 1, fitted_id, sum(excess - bias) / (count(*) + 5)
    FROM biases JOIN sides ON given_id = id AND parity = (step & 1)
    WHERE step < 19
    GROUP BY step, fitted_id
)
SELECT business_id, count(*) AS rated_reviews, avg(stars) AS average_stars,
       any_value(overall + bias) AS adjusted_stars
FROM rated JOIN biases ON id = business_id AND step = 19
GROUP BY business_id
