-- uses: key_rejects, review_winners, product_winners, encoded_rows
WITH kr AS (SELECT part_no, reason FROM key_rejects),
long_reviews AS (
  SELECT part_no, CASE WHEN length(user_id) > 30 THEN 'reviewerid too long' ELSE 'asin too long' END AS reason
  FROM review_winners WHERE length(user_id) > 30 OR length(asin) > 15),
texts AS (SELECT DISTINCT part_no, asin, product_information FROM encoded_rows),
product_dupes AS (
  SELECT t.part_no, 'duplicate key' AS reason FROM texts t JOIN product_winners w ON t.asin = w.asin
  WHERE NOT (t.part_no = w.part_no AND t.product_information IS NOT DISTINCT FROM w.product_information)),
product_long AS (SELECT part_no, 'asin too long' AS reason FROM product_winners WHERE length(asin) > 15),
tagged AS (
  SELECT 'review_product_metadata' AS "table", part_no, reason FROM kr
  UNION ALL SELECT 'review_embeddings', part_no, reason FROM kr
  UNION ALL SELECT 'review_embeddings', part_no, reason FROM long_reviews
  UNION ALL SELECT 'product_embeddings', part_no, reason FROM product_dupes
  UNION ALL SELECT 'product_embeddings', part_no, reason FROM product_long)
SELECT "table", part_no, reason, CAST(count(*) AS BIGINT) AS rows FROM tagged GROUP BY ALL
