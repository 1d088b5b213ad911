-- uses: stock_entries
-- The stock of each product and branch in every poll.
SELECT * EXCLUDE (fetched_at) FROM stock_entries
