-- uses: master_room_rates
-- Hotel dates with more than one distinct master-room rate row.
SELECT hotel_id, base_date, count(*) AS rate_rows, min(base_price) AS min_base, max(base_price) AS max_base
FROM master_room_rates
GROUP BY hotel_id, base_date
HAVING count(*) > 1
