-- uses: encoded_rows
SELECT part_no, asin, average_rating, CAST(helpful_vote AS INTEGER) AS helpful_vote, parent_asin, rating, store, user_id, year, month, std_price, std_rating_number, main_category_all_beauty, main_category_all_electronics, main_category_amazon_fashion, main_category_amazon_home, main_category_arts_crafts_sewing, main_category_cell_phones_accessories, main_category_computers, main_category_grocery, main_category_health_personal_care, main_category_industrial_scientific, main_category_movies_tv, main_category_office_products, main_category_pet_supplies, main_category_sports_outdoors, main_category_tools_home_improvement, main_category_toys_games, main_category_unspecified, verified_purchase FROM encoded_rows
