-- uses: encoded_rows
-- Per asin, the distinct (part_no, product_information) with the smallest part, then text.
SELECT asin, part_no, product_information FROM (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY part_no, product_information) AS rn
  FROM (SELECT DISTINCT part_no, asin, product_information FROM encoded_rows))
WHERE rn = 1
