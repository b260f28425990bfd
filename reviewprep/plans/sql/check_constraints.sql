-- uses: encoded_rows
SELECT user_id, asin, text,
       CASE WHEN user_id IS NULL OR asin IS NULL THEN 'null key'
            WHEN length(user_id) > 30 THEN 'reviewerid too long'
            WHEN length(asin) > 15 THEN 'asin too long'
            WHEN coalesce(len(list_transform(range(384), lambda i: CAST(CAST('0x' || substr(md5(text || ':' || CAST(i AS VARCHAR)), 1, 8) AS UBIGINT) / 4294967296.0 AS FLOAT))), -1) <> 384 THEN 'bad vector size' END AS reason
FROM (SELECT DISTINCT user_id, asin, text FROM encoded_rows)
