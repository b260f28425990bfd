-- uses: part_reviews, merged_rows
SELECT f.part_no, CAST(count(m.part_no) AS BIGINT) AS merged_rows
FROM (SELECT DISTINCT part_no FROM part_reviews) f LEFT JOIN merged_rows m ON f.part_no = m.part_no
GROUP BY f.part_no
