-- Signed and absolute days from 2024-07-01 per company and stay date.
SELECT company_id, considered_date,
       CAST(considered_date - DATE '2024-07-01' AS INTEGER) AS days_before,
       CAST(abs(considered_date - DATE '2024-07-01') AS INTEGER) AS days_prior
FROM (SELECT DISTINCT company_id, considered_date FROM hotel_booking_room_analysis)
