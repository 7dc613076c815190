-- uses: pricing_scope
-- Stay dates from 2024-07-01 to 2024-12-31 without a rate-card row for the hotel's pricing room type.
SELECT s.hotel_id, s.room_type_id, d.date_day
FROM pricing_scope s,
     LATERAL (SELECT CAST(x AS DATE) AS date_day
              FROM unnest(generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS t(x)) d
WHERE s.room_type_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hotel_booking_base_price bp
                  WHERE bp.room_type_id = s.room_type_id AND bp.base_date = d.date_day)
