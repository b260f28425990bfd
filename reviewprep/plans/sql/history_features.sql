-- uses: part_reviews
SELECT user_id, asin, parent_asin, timestamp, rating,
  CASE WHEN user_id IS NULL THEN 0 ELSE count(*) OVER by_user END AS user_reviews,
  CASE WHEN user_id IS NOT NULL THEN avg(rating) OVER by_user END AS user_mean_rating,
  CASE WHEN parent_asin IS NULL THEN 0 ELSE count(*) OVER by_product END AS product_reviews,
  CASE WHEN parent_asin IS NOT NULL THEN avg(rating) OVER by_product END AS product_mean_rating
FROM part_reviews
WHERE timestamp IS NOT NULL
WINDOW by_user AS (PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  by_product AS (PARTITION BY parent_asin ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
