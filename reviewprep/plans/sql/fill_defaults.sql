-- uses: merged_rows
SELECT part_no, parent_asin, asin, helpful_vote, rating, coalesce(text, 'No comment') AS text, "timestamp", user_id,
       verified_purchase, coalesce(main_category, 'unspecified') AS main_category, coalesce(title, 'No title') AS title,
       average_rating, rating_number, features, description, price, coalesce(store, 'Unknown Store') AS store,
       categories, bought_together
FROM merged_rows
