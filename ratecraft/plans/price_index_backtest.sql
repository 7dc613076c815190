-- Stored indexes of past stay dates against the occupancy at the last capture from the stay date on.
WITH snaps AS (
  SELECT company_id, considered_date, created_date, CASE WHEN isnan(cf_occ) THEN NULL ELSE cf_occ END AS cf_occ
  FROM hotel_booking_room_analysis
  WHERE hotel_booking_room_type_id IS NULL
    AND CAST(created_date AS DATE) BETWEEN considered_date AND DATE '2024-07-01'
),
final AS (
  SELECT s.company_id, s.considered_date, max(s.cf_occ) / 100 AS occ FROM snaps s
  WHERE s.created_date = (SELECT max(t.created_date) FROM snaps t
                           WHERE t.company_id = s.company_id AND t.considered_date = s.considered_date)
  GROUP BY ALL
),
rows AS (
  SELECT p.hotel_id, p.room_type_id, p.version, p.price_index AS x, f.occ AS y,
         CASE WHEN isnan(p.current_occupancy) THEN NULL ELSE p.current_occupancy END AS before
  FROM hotel_dynamic_price p JOIN hotel h ON h.id = p.hotel_id
  JOIN final f ON f.company_id = h.company_id AND f.considered_date = p.date_day
  WHERE p.version IS NOT NULL AND p.price_index IS NOT NULL AND NOT isnan(p.price_index)
    AND p.date_day < DATE '2024-07-01' AND p.date_day >= CAST(p.created_date AS DATE) AND f.occ IS NOT NULL
)
SELECT hotel_id, room_type_id, version, count(*) AS stays, avg(x) AS mean_index, avg(y) AS mean_occupancy,
       avg(y - before) AS occupancy_gain,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS index_correlation
FROM rows GROUP BY 1, 2, 3
