-- The stock rows of the last snapshot.
SELECT * FROM raw_inventory QUALIFY rank() OVER (ORDER BY snapshot_date DESC) = 1
