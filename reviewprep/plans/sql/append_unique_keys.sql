-- uses: product_winners
SELECT asin, part_no, product_information FROM product_winners
