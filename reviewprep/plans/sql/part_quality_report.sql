-- uses: part_reviews, merged_rows
WITH f AS (SELECT part_no, count(*) AS review_rows,
                  count(*) FILTER (WHERE parent_asin IS NULL OR parent_asin NOT IN (SELECT parent_asin FROM product_meta WHERE parent_asin IS NOT NULL)) AS no_product
           FROM part_reviews GROUP BY part_no),
m AS (SELECT part_no, count(*) AS merged_rows,
             count(*) FILTER (WHERE "timestamp" IS NULL) AS no_timestamp,
             count(*) FILTER (WHERE "timestamp" IS NOT NULL AND (asin IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN CAST(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) IS NULL)) AS no_asin_or_price,
             count(*) FILTER (WHERE "timestamp" IS NOT NULL AND asin IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN CAST(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS kept_rows
      FROM merged_rows GROUP BY part_no)
SELECT f.part_no, CAST(f.review_rows AS BIGINT) AS review_rows, CAST(f.no_product AS BIGINT) AS no_product,
       CAST(coalesce(m.merged_rows, 0) AS BIGINT) AS merged_rows, CAST(coalesce(m.no_timestamp, 0) AS BIGINT) AS no_timestamp,
       CAST(coalesce(m.no_asin_or_price, 0) AS BIGINT) AS no_asin_or_price, CAST(coalesce(m.kept_rows, 0) AS BIGINT) AS kept_rows
FROM f LEFT JOIN m ON f.part_no = m.part_no
