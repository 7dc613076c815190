-- uses: latest_price_index, holiday_calendar
-- Latest stored records of known room types with their rate card and event days.
SELECT l.id, l.hotel_id, l.room_type_id, l.date_day, l.price_index, bp.base_price, bp.min_price, bp.max_price,
       hc.power, hc.coefficient
FROM latest_price_index l
JOIN hotel_booking_base_price bp ON bp.room_type_id = l.room_type_id AND bp.base_date = l.date_day
LEFT JOIN holiday_calendar hc ON hc.hotel_id = l.hotel_id AND hc.day = l.date_day
WHERE EXISTS (SELECT 1 FROM hotel_booking_room_type rt WHERE rt.id = l.room_type_id)
