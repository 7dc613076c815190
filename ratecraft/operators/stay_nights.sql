-- uses: eligible_bookings, calendar_days
-- One row per eligible line and calendar night; day use counts its day.
SELECT e.booking_id, e.guest_id, e.price_id, e.facility_id, e.room_type_id, e.hotel_id, c.day AS stay_date
FROM eligible_bookings e
JOIN calendar_days c ON c.day BETWEEN e.arrival_date AND e.departure_date
                    AND (c.day < e.departure_date OR e.arrival_date = e.departure_date)
