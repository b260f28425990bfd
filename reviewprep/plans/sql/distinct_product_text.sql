-- uses: encoded_rows
SELECT DISTINCT part_no, asin, product_information FROM encoded_rows
