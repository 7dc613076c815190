-- Rows and missing values per input table and required column.
SELECT 'hotel_booking_room_analysis' AS table_name, c AS column_name, n AS total_rows, m AS null_rows FROM (
  SELECT count(*) AS n, count(*) FILTER (WHERE company_id IS NULL) AS a,
         count(*) FILTER (WHERE considered_date IS NULL) AS b, count(*) FILTER (WHERE created_date IS NULL) AS d
  FROM hotel_booking_room_analysis) UNPIVOT (m FOR c IN (a AS 'company_id', b AS 'considered_date', d AS 'created_date'))
UNION ALL
SELECT 'hotel_booking_room_type', c, n, m FROM (
  SELECT count(*) AS n, count(*) FILTER (WHERE id IS NULL) AS a, count(*) FILTER (WHERE hotel_id IS NULL) AS b,
         count(*) FILTER (WHERE capacity IS NULL) AS d
  FROM hotel_booking_room_type) UNPIVOT (m FOR c IN (a AS 'id', b AS 'hotel_id', d AS 'capacity'))
UNION ALL
SELECT 'hotel_booking_base_price', c, n, m FROM (
  SELECT count(*) AS n, count(*) FILTER (WHERE room_type_id IS NULL) AS a,
         count(*) FILTER (WHERE base_date IS NULL) AS b,
         count(*) FILTER (WHERE base_price IS NULL OR isnan(base_price)) AS d,
         count(*) FILTER (WHERE min_price IS NULL OR isnan(min_price)) AS e,
         count(*) FILTER (WHERE max_price IS NULL OR isnan(max_price)) AS f
  FROM hotel_booking_base_price)
  UNPIVOT (m FOR c IN (a AS 'room_type_id', b AS 'base_date', d AS 'base_price', e AS 'min_price', f AS 'max_price'))
UNION ALL
SELECT 'hotel_booking_holiday_special_event', c, n, m FROM (
  SELECT count(*) AS n, count(*) FILTER (WHERE hotel_id IS NULL) AS a, count(*) FILTER (WHERE start_date IS NULL) AS b,
         count(*) FILTER (WHERE end_date IS NULL) AS d, count(*) FILTER (WHERE power IS NULL) AS e,
         count(*) FILTER (WHERE is_imported IS NULL) AS f
  FROM hotel_booking_holiday_special_event)
  UNPIVOT (m FOR c IN (a AS 'hotel_id', b AS 'start_date', d AS 'end_date', e AS 'power', f AS 'is_imported'))
UNION ALL
SELECT 'hotel_booking', c, n, m FROM (
  SELECT count(*) AS n, count(*) FILTER (WHERE id IS NULL) AS a, count(*) FILTER (WHERE hotel_id IS NULL) AS b,
         count(*) FILTER (WHERE arrival_date IS NULL) AS d, count(*) FILTER (WHERE departure_date IS NULL) AS e,
         count(*) FILTER (WHERE room_count IS NULL) AS f
  FROM hotel_booking)
  UNPIVOT (m FOR c IN (a AS 'id', b AS 'hotel_id', d AS 'arrival_date', e AS 'departure_date', f AS 'room_count'))
UNION ALL
SELECT 'hotel_booking_guest', c, n, m FROM (
  SELECT count(*) AS n, count(*) FILTER (WHERE hotel_booking_id IS NULL) AS a, count(*) FILTER (WHERE night IS NULL) AS b
  FROM hotel_booking_guest) UNPIVOT (m FOR c IN (a AS 'hotel_booking_id', b AS 'night'))
UNION ALL
SELECT 'hotel_booking_price', c, n, m FROM (
  SELECT count(*) AS n, count(*) FILTER (WHERE hotel_booking_id IS NULL) AS a,
         count(*) FILTER (WHERE total_price IS NULL OR isnan(total_price)) AS b
  FROM hotel_booking_price) UNPIVOT (m FOR c IN (a AS 'hotel_booking_id', b AS 'total_price'))
UNION ALL
SELECT 'hotel_dynamic_price', c, n, m FROM (
  SELECT count(*) AS n, count(*) FILTER (WHERE created_date IS NULL) AS a, count(*) FILTER (WHERE date_day IS NULL) AS b,
         count(*) FILTER (WHERE hotel_id IS NULL) AS d, count(*) FILTER (WHERE room_type_id IS NULL) AS e
  FROM hotel_dynamic_price)
  UNPIVOT (m FOR c IN (a AS 'created_date', b AS 'date_day', d AS 'hotel_id', e AS 'room_type_id'))
