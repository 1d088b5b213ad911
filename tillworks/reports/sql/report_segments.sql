-- uses: rfm
-- The number of customers in each segment.
SELECT segment, count(*) AS customers FROM rfm GROUP BY ALL
