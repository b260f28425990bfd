-- uses: part_stats
SELECT part_no, CAST(rows AS BIGINT) AS rows, price_mean, price_std, rating_number_mean, rating_number_std FROM part_stats
