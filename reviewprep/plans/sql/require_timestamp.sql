-- uses: merged_rows
SELECT * FROM merged_rows WHERE "timestamp" IS NOT NULL
