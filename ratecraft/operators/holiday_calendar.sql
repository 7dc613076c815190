-- uses: calendar_days
-- Distinct imported-event days from 2024-07-01 to 2024-12-31 with a coefficient for their power.
SELECT DISTINCT e.hotel_id, c.day, e.power, k.coefficient
FROM hotel_booking_holiday_special_event e
JOIN calendar_days c ON c.day BETWEEN e.start_date AND e.end_date
JOIN hse_coefficient k ON k.power = e.power
WHERE e.is_imported AND c.day BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
