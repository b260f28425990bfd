SELECT parent_asin, coalesce(description[1], 'No description') AS description_text FROM product_meta
