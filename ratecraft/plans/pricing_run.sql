-- uses: price_records
-- The records a run appends are the price records of the next version.
SELECT * FROM price_records
