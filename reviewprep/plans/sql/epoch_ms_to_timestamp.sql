-- uses: part_reviews
SELECT user_id, asin, "timestamp", to_timestamp((CASE WHEN "timestamp" >= 0 THEN "timestamp" // 1000 ELSE -((-"timestamp") // 1000) END)) AS review_time
FROM part_reviews WHERE "timestamp" IS NOT NULL
