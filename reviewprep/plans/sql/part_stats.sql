-- uses: cleaned_rows
-- Per-part mean, population deviation, min and max of parsed price and rating_number.
SELECT part_no, count(*) AS rows,
       avg(pv) AS price_mean, stddev_pop(pv) AS price_std, min(pv) AS price_min, max(pv) AS price_max,
       avg(rn) AS rating_number_mean, stddev_pop(rn) AS rating_number_std, min(rn) AS rn_min, max(rn) AS rn_max
FROM (SELECT part_no, CASE WHEN regexp_full_match(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN CAST(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS pv, CAST(rating_number AS DOUBLE) AS rn FROM cleaned_rows)
GROUP BY part_no
