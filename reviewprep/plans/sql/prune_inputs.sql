SELECT parent_asin, main_category, title, average_rating, rating_number, features, description, price, store,
       categories, bought_together
FROM product_meta
