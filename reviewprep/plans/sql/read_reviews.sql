-- uses: part_reviews
SELECT part_no, user_id, asin, parent_asin, rating, title, text, images, "timestamp", verified_purchase, helpful_vote
FROM part_reviews
