-- uses: review_winners
SELECT user_id AS reviewerid, asin, text AS reviewtext FROM review_winners
WHERE length(user_id) <= 30 AND length(asin) <= 15 ORDER BY user_id, asin LIMIT 5
