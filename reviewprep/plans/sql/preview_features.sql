-- uses: review_winners
SELECT asin, average_rating, CAST(helpful_vote AS INTEGER) AS helpful_vote, parent_asin, rating
FROM review_winners ORDER BY user_id, asin LIMIT 5
