-- Every history row at the latest valid capture time of its key, all stay dates.
SELECT d.* FROM hotel_dynamic_price d
JOIN (SELECT hotel_id, date_day, room_type_id, max(created_date) AS t FROM hotel_dynamic_price
      WHERE version IS NOT NULL AND price_index IS NOT NULL AND NOT isnan(price_index)
      GROUP BY hotel_id, date_day, room_type_id) m
  ON m.hotel_id = d.hotel_id AND m.date_day = d.date_day AND m.room_type_id = d.room_type_id AND m.t = d.created_date
