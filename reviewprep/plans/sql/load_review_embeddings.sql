-- uses: review_winners
SELECT user_id AS reviewerid, asin, text AS reviewtext, list_transform(range(384), lambda i: CAST(CAST('0x' || substr(md5(text || ':' || CAST(i AS VARCHAR)), 1, 8) AS UBIGINT) / 4294967296.0 AS FLOAT)) AS review_embedding
FROM review_winners WHERE length(user_id) <= 30 AND length(asin) <= 15
