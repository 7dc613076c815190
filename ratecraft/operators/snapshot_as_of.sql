-- Latest hotel-total capture dated on or before 2024-07-01 and on or before 2024-06-23, per future stay date.
SELECT company_id, considered_date,
       max(created_date) FILTER (WHERE hotel_booking_room_type_id IS NULL
                                   AND CAST(created_date AS DATE) <= DATE '2024-07-01') AS max_created_current,
       max(created_date) FILTER (WHERE hotel_booking_room_type_id IS NULL
                                   AND CAST(created_date AS DATE) <= DATE '2024-06-23') AS max_created_previous
FROM hotel_booking_room_analysis
WHERE considered_date >= DATE '2024-07-01'
GROUP BY company_id, considered_date
