-- uses: calendar_days
-- Hotel days covered by imported events of two or more distinct non-NULL powers.
SELECT e.hotel_id, c.day, count(DISTINCT e.power) AS powers, min(e.power) AS min_power, max(e.power) AS max_power
FROM hotel_booking_holiday_special_event e
JOIN calendar_days c ON c.day BETWEEN e.start_date AND e.end_date
WHERE e.is_imported AND e.power IS NOT NULL
GROUP BY e.hotel_id, c.day
HAVING count(DISTINCT e.power) >= 2
