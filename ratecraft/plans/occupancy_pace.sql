-- uses: pricing_scope, snapshot_occupancy
-- Current and week-old occupancy on the future rate-card dates of each hotel's pricing room type.
SELECT s.hotel_id, d.date_day, o.occupancy_rates, o.occupancy_rates_past
FROM pricing_scope s
JOIN (SELECT DISTINCT room_type_id, base_date AS date_day FROM hotel_booking_base_price
      WHERE base_date >= DATE '2024-07-01') d ON d.room_type_id = s.room_type_id
LEFT JOIN snapshot_occupancy o ON o.company_id = s.company_id AND o.considered_date = d.date_day
