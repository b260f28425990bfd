-- uses: encoded_rows
SELECT * EXCLUDE (rn), CASE WHEN user_id IS NULL THEN 'null key' ELSE 'duplicate key' END AS reason FROM (
  SELECT *, CASE WHEN user_id IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY user_id, asin ORDER BY part_no NULLS FIRST, year NULLS FIRST, month NULLS FIRST, rating NULLS FIRST, helpful_vote NULLS FIRST, verified_purchase NULLS FIRST, text NULLS FIRST, asin NULLS FIRST, average_rating NULLS FIRST, parent_asin NULLS FIRST, store NULLS FIRST, user_id NULLS FIRST, std_price NULLS FIRST, std_rating_number NULLS FIRST, main_category_all_beauty NULLS FIRST, main_category_all_electronics NULLS FIRST, main_category_amazon_fashion NULLS FIRST, main_category_amazon_home NULLS FIRST, main_category_arts_crafts_sewing NULLS FIRST, main_category_cell_phones_accessories NULLS FIRST, main_category_computers NULLS FIRST, main_category_grocery NULLS FIRST, main_category_health_personal_care NULLS FIRST, main_category_industrial_scientific NULLS FIRST, main_category_movies_tv NULLS FIRST, main_category_office_products NULLS FIRST, main_category_pet_supplies NULLS FIRST, main_category_sports_outdoors NULLS FIRST, main_category_tools_home_improvement NULLS FIRST, main_category_toys_games NULLS FIRST, main_category_unspecified NULLS FIRST, product_information NULLS FIRST) END AS rn
  FROM encoded_rows)
WHERE rn <> 1
