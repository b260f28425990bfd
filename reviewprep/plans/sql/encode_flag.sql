-- uses: part_reviews
SELECT verified_purchase, CAST(CASE WHEN lower(CAST(verified_purchase AS VARCHAR)) = 'true' THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM (SELECT DISTINCT verified_purchase FROM part_reviews)
