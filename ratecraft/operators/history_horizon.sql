-- Stored price records dated 2024-07-01 to 2024-12-31 with a version and a price index.
SELECT * FROM hotel_dynamic_price
WHERE date_day BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
  AND version IS NOT NULL AND price_index IS NOT NULL
