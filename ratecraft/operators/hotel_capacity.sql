-- Summed capacity of each hotel's room types that are not exactly 'no_show'.
SELECT hotel_id, CAST(sum(capacity) AS BIGINT) AS capacity
FROM hotel_booking_room_type
WHERE category IS DISTINCT FROM 'no_show'
GROUP BY hotel_id
