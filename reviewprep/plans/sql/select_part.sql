-- uses: part_reviews, merged_rows
-- Merged rows of the lowest part number present.
SELECT * FROM merged_rows WHERE part_no = (SELECT min(part_no) FROM part_reviews)
