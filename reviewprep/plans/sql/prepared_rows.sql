-- uses: merged_rows
-- Complete merged rows with UTC year and month, first description and text defaults.
SELECT part_no, parent_asin, asin, helpful_vote, rating, coalesce(text, 'No comment') AS text, user_id,
       verified_purchase, coalesce(main_category, 'unspecified') AS main_category,
       coalesce(title, 'No title') AS title, average_rating, rating_number,
       coalesce(description[1], 'No description') AS description, price,
       coalesce(store, 'Unknown Store') AS store,
       CAST(year((DATE '1970-01-01' + CAST(floor((CASE WHEN "timestamp" >= 0 THEN "timestamp" // 1000 ELSE -((-"timestamp") // 1000) END) / 86400.0) AS INTEGER))) AS INTEGER) AS year,
       CAST(month((DATE '1970-01-01' + CAST(floor((CASE WHEN "timestamp" >= 0 THEN "timestamp" // 1000 ELSE -((-"timestamp") // 1000) END) / 86400.0) AS INTEGER))) AS INTEGER) AS month
FROM merged_rows
WHERE "timestamp" IS NOT NULL AND asin IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN CAST(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL
