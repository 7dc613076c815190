-- uses: history_horizon
-- Latest and previous run (by capture time, ties as one run at their highest index) per key of the horizon.
WITH r AS (
  SELECT *, dense_rank() OVER (PARTITION BY hotel_id, date_day, room_type_id ORDER BY created_date DESC) AS run
  FROM history_horizon
)
SELECT hotel_id, room_type_id, date_day,
       max(created_date) FILTER (WHERE run = 1) AS latest_created,
       max(price_index) FILTER (WHERE run = 1) AS latest_index,
       max(created_date) FILTER (WHERE run = 2) AS previous_created,
       max(price_index) FILTER (WHERE run = 2) AS previous_index,
       max(price_index) FILTER (WHERE run = 1) - max(price_index) FILTER (WHERE run = 2) AS index_change
FROM r WHERE run <= 2
GROUP BY hotel_id, room_type_id, date_day
