-- uses: product_winners
SELECT asin, product_information, list_transform(range(384), lambda i: CAST(CAST('0x' || substr(md5(product_information || ':' || CAST(i AS VARCHAR)), 1, 8) AS UBIGINT) / 4294967296.0 AS FLOAT)) AS product_embedding
FROM product_winners WHERE length(asin) <= 15
