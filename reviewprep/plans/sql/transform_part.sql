-- uses: part_reviews, encoded_rows
-- Encoded rows of the lowest part number present (statistics are per part either way).
SELECT * FROM encoded_rows WHERE part_no = (SELECT min(part_no) FROM part_reviews)
