-- uses: cleaned_rows
SELECT c.main_category,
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
       CAST(c.main_category IS NOT DISTINCT FROM 'unspecified' AS DOUBLE) AS main_category_unspecified
FROM (SELECT DISTINCT main_category FROM cleaned_rows) c
