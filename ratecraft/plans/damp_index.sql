-- uses: dynamic_prices
-- Index pulled toward 0.9 when outside [0.7, 1.13].
SELECT hotel_id, considered_date, price_index, CASE WHEN price_index > 1.13 THEN 0.9 + abs(price_index - 0.9) * 0.45 WHEN price_index < 0.7 THEN 0.9 - abs(price_index - 0.9) * 0.35 ELSE price_index END AS damped_index FROM dynamic_prices
