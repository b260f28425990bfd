-- uses: cleaned_rows, part_stats
-- Encoded rows: per-part z-scores (0 for a constant column), the 17 indicators and the flag.
SELECT c.part_no, c.asin, c.average_rating, c.helpful_vote, c.parent_asin, c.rating, c.store, c.user_id,
       c.year, c.month, c.text, c.product_information,
       CASE WHEN c.pv IS NULL THEN NULL WHEN s.price_std = 0 OR s.price_min = s.price_max THEN 0.0
            ELSE (c.pv - s.price_mean) / s.price_std END AS std_price,
       CASE WHEN c.rn IS NULL THEN NULL WHEN s.rating_number_std = 0 OR s.rn_min = s.rn_max THEN 0.0
            ELSE (c.rn - s.rating_number_mean) / s.rating_number_std END AS std_rating_number,
       CAST(c.main_category IS NOT DISTINCT FROM 'all beauty' AS DOUBLE) AS main_category_all_beauty,
       CAST(c.main_category IS NOT DISTINCT FROM 'all electronics' AS DOUBLE) AS main_category_all_electronics,
       CAST(c.main_category IS NOT DISTINCT FROM 'amazon fashion' AS DOUBLE) AS main_category_amazon_fashion,
       CAST(c.main_category IS NOT DISTINCT FROM 'amazon home' AS DOUBLE) AS main_category_amazon_home,
       CAST(c.main_category IS NOT DISTINCT FROM 'arts crafts sewing' AS DOUBLE) AS main_category_arts_crafts_sewing,
       CAST(c.main_category IS NOT DISTINCT FROM 'cell phones accessories' AS DOUBLE) AS main_category_cell_phones_accessories,
       CAST(c.main_category IS NOT DISTINCT FROM 'computers' AS DOUBLE) AS main_category_computers,
       CAST(c.main_category IS NOT DISTINCT FROM 'grocery' AS DOUBLE) AS main_category_grocery,
       CAST(c.main_category IS NOT DISTINCT FROM 'health personal care' AS DOUBLE) AS main_category_health_personal_care,
       CAST(c.main_category IS NOT DISTINCT FROM 'industrial scientific' AS DOUBLE) AS main_category_industrial_scientific,
       CAST(c.main_category IS NOT DISTINCT FROM 'movies tv' AS DOUBLE) AS main_category_movies_tv,
       CAST(c.main_category IS NOT DISTINCT FROM 'office products' AS DOUBLE) AS main_category_office_products,
       CAST(c.main_category IS NOT DISTINCT FROM 'pet supplies' AS DOUBLE) AS main_category_pet_supplies,
       CAST(c.main_category IS NOT DISTINCT FROM 'sports outdoors' AS DOUBLE) AS main_category_sports_outdoors,
       CAST(c.main_category IS NOT DISTINCT FROM 'tools home improvement' AS DOUBLE) AS main_category_tools_home_improvement,
       CAST(c.main_category IS NOT DISTINCT FROM 'toys games' AS DOUBLE) AS main_category_toys_games,
       CAST(c.main_category IS NOT DISTINCT FROM 'unspecified' AS DOUBLE) AS main_category_unspecified,
       CAST(CASE WHEN lower(CAST(c.verified_purchase AS VARCHAR)) = 'true' THEN 1 ELSE 0 END AS INTEGER) AS verified_purchase
FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN CAST(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS pv, CAST(rating_number AS DOUBLE) AS rn FROM cleaned_rows) c
JOIN part_stats s ON c.part_no = s.part_no
