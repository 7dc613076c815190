-- uses: dynamic_prices
-- The exported rows are the flagship rows.
SELECT * FROM dynamic_prices
