SELECT * FROM product_meta
