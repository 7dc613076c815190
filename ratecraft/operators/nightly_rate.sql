-- uses: booking_lines
-- Rate per night and revenue share of each line; NULL on a zero or NULL divisor.
SELECT booking_id, guest_id, price_id, facility_id, room_type_id,
       CASE WHEN night > 0 THEN total_price / nullif(room_count * night, 0)
            ELSE total_price / nullif(room_count, 0) END AS rate,
       total_price / nullif(room_count * night, 0) AS revenue_share
FROM booking_lines
