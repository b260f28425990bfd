-- Review rows of part files ('reviews_part_' + six digits + '.jsonl.gz') with their part number.
SELECT *, CAST(regexp_extract(file_name, '^reviews_part_([0-9]{6})\.jsonl\.gz$', 1) AS INTEGER) AS part_no
FROM reviews
WHERE regexp_full_match(file_name, 'reviews_part_[0-9]{6}\.jsonl\.gz')
