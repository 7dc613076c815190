-- uses: stay_nights, nightly_rate
-- Event days against the mean of the hotel's normal days of the same year, month and weekday.
WITH days AS (
  SELECT s.hotel_id, s.stay_date AS day, count(*) AS rooms, avg(r.rate) AS adr
  FROM stay_nights s
  JOIN (SELECT DISTINCT * FROM nightly_rate) r ON r.booking_id = s.booking_id AND r.guest_id = s.guest_id AND r.price_id = s.price_id
   AND r.facility_id = s.facility_id AND r.room_type_id = s.room_type_id
  WHERE s.stay_date < DATE '2024-07-01' GROUP BY 1, 2
),
marked AS (
  SELECT d.*, (SELECT count(*) FROM hotel_booking_holiday_special_event e WHERE e.hotel_id = d.hotel_id
                AND e.is_imported AND d.day BETWEEN e.start_date AND e.end_date) AS events,
         (SELECT max(power) FROM hotel_booking_holiday_special_event e WHERE e.hotel_id = d.hotel_id
           AND e.is_imported AND d.day BETWEEN e.start_date AND e.end_date) AS power
  FROM days d
),
normal AS (
  SELECT hotel_id, date_trunc('month', day) AS month, isodow(day) AS weekday, avg(adr) AS adr, avg(rooms) AS rooms
  FROM marked WHERE events = 0 GROUP BY 1, 2, 3
),
compared AS (
  SELECT m.power, m.adr / nullif(n.adr, 0) AS a, m.rooms / nullif(n.rooms, 0) AS r
  FROM marked m JOIN normal n ON n.hotel_id = m.hotel_id AND n.month = date_trunc('month', m.day) AND n.weekday = isodow(m.day)
  WHERE m.power IS NOT NULL
)
SELECT c.power, (SELECT max(coefficient) FROM hse_coefficient k WHERE k.power = c.power) AS coefficient,
       count(*) AS event_days, avg(a) AS adr_ratio, avg(r) AS rooms_ratio
FROM compared c WHERE a IS NOT NULL AND r IS NOT NULL GROUP BY c.power
