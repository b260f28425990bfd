-- uses: part_reviews
SELECT "timestamp", CAST(year((DATE '1970-01-01' + CAST(floor((CASE WHEN "timestamp" >= 0 THEN "timestamp" // 1000 ELSE -((-"timestamp") // 1000) END) / 86400.0) AS INTEGER))) AS INTEGER) AS year, CAST(month((DATE '1970-01-01' + CAST(floor((CASE WHEN "timestamp" >= 0 THEN "timestamp" // 1000 ELSE -((-"timestamp") // 1000) END) / 86400.0) AS INTEGER))) AS INTEGER) AS month
FROM (SELECT DISTINCT "timestamp" FROM part_reviews WHERE "timestamp" IS NOT NULL)
