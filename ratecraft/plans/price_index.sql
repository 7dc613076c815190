-- uses: priced_rows
-- Index and price of every 2024 feature row, past dates included.
SELECT hotel_id, considered_date, price_index, dynamic_price FROM priced_rows
