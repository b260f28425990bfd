-- uses: review_winners
WITH months AS (
  SELECT CASE WHEN main_category_all_beauty = 1 THEN 'all beauty' WHEN main_category_all_electronics = 1 THEN 'all electronics' WHEN main_category_amazon_fashion = 1 THEN 'amazon fashion' WHEN main_category_amazon_home = 1 THEN 'amazon home' WHEN main_category_arts_crafts_sewing = 1 THEN 'arts crafts sewing' WHEN main_category_cell_phones_accessories = 1 THEN 'cell phones accessories' WHEN main_category_computers = 1 THEN 'computers' WHEN main_category_grocery = 1 THEN 'grocery' WHEN main_category_health_personal_care = 1 THEN 'health personal care' WHEN main_category_industrial_scientific = 1 THEN 'industrial scientific' WHEN main_category_movies_tv = 1 THEN 'movies tv' WHEN main_category_office_products = 1 THEN 'office products' WHEN main_category_pet_supplies = 1 THEN 'pet supplies' WHEN main_category_sports_outdoors = 1 THEN 'sports outdoors' WHEN main_category_tools_home_improvement = 1 THEN 'tools home improvement' WHEN main_category_toys_games = 1 THEN 'toys games' WHEN main_category_unspecified = 1 THEN 'unspecified' ELSE 'other' END AS category,
         year, month, count(*) AS reviews, count(*) FILTER (verified_purchase = 1) AS verified_purchases, avg(rating) AS mean_rating
  FROM review_winners GROUP BY 1, 2, 3)
SELECT m.*, m.reviews - coalesce(b.reviews, 0) AS reviews_change
FROM months m LEFT JOIN months b
  ON m.category = b.category AND m.year * 12 + m.month = b.year * 12 + b.month + 1
