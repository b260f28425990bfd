-- uses: cleaned_rows
WITH x AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN CAST(regexp_replace(price, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS pv, CAST(rating_number AS DOUBLE) AS rn FROM cleaned_rows),
s AS (SELECT avg(pv) AS pm, stddev_pop(pv) AS ps, min(pv) AS plo, max(pv) AS phi,
             avg(rn) AS rm, stddev_pop(rn) AS rs, min(rn) AS rlo, max(rn) AS rhi FROM x)
SELECT DISTINCT x.price, x.rating_number,
       CASE WHEN x.pv IS NULL THEN NULL WHEN s.ps = 0 OR s.plo = s.phi THEN 0.0 ELSE (x.pv - s.pm) / s.ps END AS std_price,
       CASE WHEN x.rn IS NULL THEN NULL WHEN s.rs = 0 OR s.rlo = s.rhi THEN 0.0 ELSE (x.rn - s.rm) / s.rs END AS std_rating_number
FROM x, s
