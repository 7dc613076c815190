-- uses: calendar_days
-- Per hotel: last imported-event day of 2024 and, independently, the highest power.
SELECT e.hotel_id, max(c.day) AS date_actual, max(e.power) AS power
FROM hotel_booking_holiday_special_event e
JOIN calendar_days c ON c.day BETWEEN e.start_date AND e.end_date
WHERE e.is_imported AND year(c.day) = 2024
GROUP BY e.hotel_id
