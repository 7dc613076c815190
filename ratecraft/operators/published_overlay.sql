-- uses: dynamic_prices, published_prices
-- Flagship rows with price and index from the best published row of the same hotel and date.
WITH best AS (
  SELECT hotel_id, date_day, dynamic_price, price_index FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, date_day
                                 ORDER BY dynamic_price DESC NULLS LAST, price_index DESC NULLS LAST) AS rn
    FROM published_prices) WHERE rn = 1
)
SELECT d.* REPLACE (b.price_index AS price_index, b.dynamic_price AS dynamic_price)
FROM dynamic_prices d
LEFT JOIN best b ON b.hotel_id = d.hotel_id AND b.date_day = d.considered_date
