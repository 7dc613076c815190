-- Rooms at the newest hotel-total capture made n or more days before the stay.
WITH rows AS (
  SELECT company_id, considered_date, created_date, no_rooms, CAST(created_date AS DATE) AS day
  FROM hotel_booking_room_analysis WHERE hotel_booking_room_type_id IS NULL
),
keys AS (SELECT DISTINCT company_id, considered_date FROM rows),
cuts AS (SELECT company_id, considered_date, n, considered_date - n AS cut
         FROM keys CROSS JOIN (VALUES (90), (60), (30), (14), (7)) v(n)),
newest AS (
  SELECT c.company_id, c.considered_date, c.n, max(r.created_date) AS t
  FROM cuts c JOIN rows r ON r.company_id = c.company_id AND r.considered_date = c.considered_date AND r.day <= c.cut
  WHERE c.cut <= DATE '2024-07-01' GROUP BY ALL
),
points AS (
  SELECT t.company_id, t.considered_date, t.n, max(r.no_rooms) AS rooms
  FROM newest t JOIN rows r ON r.company_id = t.company_id AND r.considered_date = t.considered_date AND r.created_date = t.t
  GROUP BY ALL
)
SELECT h.id AS hotel_id, k.considered_date,
       max(p.rooms) FILTER (n = 90) AS rooms_90, max(p.rooms) FILTER (n = 60) AS rooms_60,
       max(p.rooms) FILTER (n = 30) AS rooms_30, max(p.rooms) FILTER (n = 14) AS rooms_14,
       max(p.rooms) FILTER (n = 7) AS rooms_7
FROM keys k JOIN hotel h ON h.company_id = k.company_id
LEFT JOIN points p ON p.company_id = k.company_id AND p.considered_date = k.considered_date
GROUP BY 1, 2
