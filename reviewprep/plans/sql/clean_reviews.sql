-- uses: cleaned_rows
SELECT * FROM cleaned_rows
