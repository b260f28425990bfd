-- uses: merged_rows
SELECT * FROM merged_rows
