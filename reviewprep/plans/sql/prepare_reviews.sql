-- uses: prepared_rows
SELECT * FROM prepared_rows
