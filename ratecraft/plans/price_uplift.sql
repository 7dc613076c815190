-- uses: dynamic_prices
-- Price against base rate: price / base - 1, NULL for a NULL price or a zero base.
SELECT hotel_id, considered_date, base_price, dynamic_price,
       CASE WHEN dynamic_price IS NULL OR base_price = 0 THEN NULL ELSE dynamic_price / base_price - 1 END
         AS base_vs_dynamic
FROM dynamic_prices
