-- uses: encoded_rows
SELECT part_no, user_id, asin, text, list_transform(range(384), lambda i: CAST(CAST('0x' || substr(md5(text || ':' || CAST(i AS VARCHAR)), 1, 8) AS UBIGINT) / 4294967296.0 AS FLOAT)) AS embedding FROM (SELECT DISTINCT part_no, user_id, asin, text FROM encoded_rows)
