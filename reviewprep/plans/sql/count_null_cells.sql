-- uses: encoded_rows
SELECT part_no, CAST(sum(CAST((asin IS NULL) AS BIGINT) + CAST((average_rating IS NULL OR isnan(average_rating)) AS BIGINT) + CAST((helpful_vote IS NULL) AS BIGINT) + CAST((parent_asin IS NULL) AS BIGINT) + CAST((rating IS NULL OR isnan(rating)) AS BIGINT) + CAST((store IS NULL) AS BIGINT) + CAST((user_id IS NULL) AS BIGINT) + CAST((year IS NULL) AS BIGINT) + CAST((month IS NULL) AS BIGINT) + CAST((std_price IS NULL OR isnan(std_price)) AS BIGINT) + CAST((std_rating_number IS NULL OR isnan(std_rating_number)) AS BIGINT) + CAST((main_category_all_beauty IS NULL OR isnan(main_category_all_beauty)) AS BIGINT) + CAST((main_category_all_electronics IS NULL OR isnan(main_category_all_electronics)) AS BIGINT) + CAST((main_category_amazon_fashion IS NULL OR isnan(main_category_amazon_fashion)) AS BIGINT) + CAST((main_category_amazon_home IS NULL OR isnan(main_category_amazon_home)) AS BIGINT) + CAST((main_category_arts_crafts_sewing IS NULL OR isnan(main_category_arts_crafts_sewing)) AS BIGINT) + CAST((main_category_cell_phones_accessories IS NULL OR isnan(main_category_cell_phones_accessories)) AS BIGINT) + CAST((main_category_computers IS NULL OR isnan(main_category_computers)) AS BIGINT) + CAST((main_category_grocery IS NULL OR isnan(main_category_grocery)) AS BIGINT) + CAST((main_category_health_personal_care IS NULL OR isnan(main_category_health_personal_care)) AS BIGINT) + CAST((main_category_industrial_scientific IS NULL OR isnan(main_category_industrial_scientific)) AS BIGINT) + CAST((main_category_movies_tv IS NULL OR isnan(main_category_movies_tv)) AS BIGINT) + CAST((main_category_office_products IS NULL OR isnan(main_category_office_products)) AS BIGINT) + CAST((main_category_pet_supplies IS NULL OR isnan(main_category_pet_supplies)) AS BIGINT) + CAST((main_category_sports_outdoors IS NULL OR isnan(main_category_sports_outdoors)) AS BIGINT) + CAST((main_category_tools_home_improvement IS NULL OR isnan(main_category_tools_home_improvement)) AS BIGINT) + CAST((main_category_toys_games IS NULL OR isnan(main_category_toys_games)) AS BIGINT) + CAST((main_category_unspecified IS NULL OR isnan(main_category_unspecified)) AS BIGINT) + CAST((verified_purchase IS NULL) AS BIGINT)) AS BIGINT) AS null_cells
FROM (SELECT DISTINCT part_no, asin, average_rating, helpful_vote, parent_asin, rating, store, user_id, year, month, std_price, std_rating_number, main_category_all_beauty, main_category_all_electronics, main_category_amazon_fashion, main_category_amazon_home, main_category_arts_crafts_sewing, main_category_cell_phones_accessories, main_category_computers, main_category_grocery, main_category_health_personal_care, main_category_industrial_scientific, main_category_movies_tv, main_category_office_products, main_category_pet_supplies, main_category_sports_outdoors, main_category_tools_home_improvement, main_category_toys_games, main_category_unspecified, verified_purchase FROM encoded_rows)
GROUP BY part_no
