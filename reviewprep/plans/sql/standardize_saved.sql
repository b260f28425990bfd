-- uses: cleaned_rows
WITH p AS (SELECT mean, std FROM scaler_stats WHERE feature = 'price'),
r AS (SELECT mean, std FROM scaler_stats WHERE feature = 'rating_number')
SELECT DISTINCT c.price, c.rating_number,
       (CASE WHEN regexp_full_match(regexp_replace(c.price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN CAST(regexp_replace(c.price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END - p.mean) / p.std AS std_price,
       (CAST(c.rating_number AS DOUBLE) - r.mean) / r.std AS std_rating_number
FROM cleaned_rows c, p, r
