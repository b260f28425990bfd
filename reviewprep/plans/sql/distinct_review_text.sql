-- uses: encoded_rows
SELECT DISTINCT part_no, user_id, asin, text FROM encoded_rows
