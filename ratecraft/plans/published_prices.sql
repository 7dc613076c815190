-- uses: latest_price_index, holiday_calendar
-- Event-adjusted price from the latest stored index, floor tested first, rounded half away from zero.
SELECT DISTINCT l.hotel_id, l.room_type_id AS room_type, l.date_day, l.previous_week_occupancy,
       l.current_occupancy, hc.power AS hse, l.adr, l.price_index,
       round(CASE WHEN p < bp.min_price THEN bp.min_price WHEN p > bp.max_price THEN bp.max_price ELSE p END)
         AS dynamic_price
FROM latest_price_index l
JOIN hotel_booking_base_price bp ON bp.room_type_id = l.room_type_id AND bp.base_date = l.date_day
LEFT JOIN holiday_calendar hc ON hc.hotel_id = l.hotel_id AND hc.day = l.date_day,
LATERAL (SELECT (bp.base_price * 0.4::DOUBLE + bp.max_price * 0.5::DOUBLE + bp.min_price * 0.1::DOUBLE)
                * l.price_index * coalesce(hc.coefficient, 1.0::DOUBLE) AS p) x
WHERE EXISTS (SELECT 1 FROM hotel_booking_room_type rt WHERE rt.id = l.room_type_id)
