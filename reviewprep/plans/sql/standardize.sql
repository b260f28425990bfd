-- uses: cleaned_rows, part_stats
SELECT DISTINCT c.part_no, c.price, c.rating_number,
       CASE WHEN c.pv IS NULL THEN NULL WHEN s.price_std = 0 OR s.price_min = s.price_max THEN 0.0
            ELSE (c.pv - s.price_mean) / s.price_std END AS std_price,
       CASE WHEN c.rn IS NULL THEN NULL WHEN s.rating_number_std = 0 OR s.rn_min = s.rn_max THEN 0.0
            ELSE (c.rn - s.rating_number_mean) / s.rating_number_std END AS std_rating_number
FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN CAST(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS pv, CAST(rating_number AS DOUBLE) AS rn FROM cleaned_rows) c
JOIN part_stats s ON c.part_no = s.part_no
