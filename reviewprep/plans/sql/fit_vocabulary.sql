-- uses: cleaned_rows
SELECT DISTINCT part_no, main_category FROM cleaned_rows
