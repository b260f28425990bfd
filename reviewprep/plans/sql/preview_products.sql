-- uses: product_winners
SELECT asin, product_information FROM product_winners WHERE length(asin) <= 15 ORDER BY asin LIMIT 5
