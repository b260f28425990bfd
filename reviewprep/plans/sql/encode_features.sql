-- uses: encoded_rows
SELECT * FROM encoded_rows
