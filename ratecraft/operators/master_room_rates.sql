-- Distinct dated rates of room types whose category is exactly 'master_room'.
SELECT DISTINCT rt.hotel_id, bp.base_date, bp.base_price, bp.min_price, bp.max_price
FROM hotel_booking_base_price bp
JOIN hotel_booking_room_type rt ON rt.id = bp.room_type_id
WHERE rt.category = 'master_room'
