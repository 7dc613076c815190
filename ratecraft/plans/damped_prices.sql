-- uses: dynamic_prices
-- Flagship rows with the damped index and the price recomputed from it.
WITH d AS (SELECT * REPLACE (CASE WHEN price_index > 1.13 THEN 0.9 + abs(price_index - 0.9) * 0.45 WHEN price_index < 0.7 THEN 0.9 - abs(price_index - 0.9) * 0.35 ELSE price_index END AS price_index) FROM dynamic_prices)
SELECT * REPLACE (
  CASE WHEN price_index IS NULL THEN NULL
       ELSE round_even(least(greatest((base_price * 0.4::DOUBLE + max_price * 0.5::DOUBLE
                                       + min_price * 0.1::DOUBLE) * price_index, min_price), max_price), 0)
  END AS dynamic_price)
FROM d
