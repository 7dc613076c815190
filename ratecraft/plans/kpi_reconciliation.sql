-- uses: daily_demand, booking_kpis
-- Snapshot against reservation rooms and occupancy per hotel and stay date of 2023-2024.
WITH s AS (
  SELECT hotel_id, considered_date, no_rooms AS snapshot_rooms, cf_occ AS snapshot_occ FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, considered_date
                                 ORDER BY no_rooms DESC NULLS LAST, cf_occ DESC NULLS LAST) AS rn
    FROM daily_demand) WHERE rn = 1
),
b AS (
  SELECT hotel_id, considered_date, no_rooms AS booking_rooms, cf_occ AS booking_occ FROM booking_kpis
  WHERE considered_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
)
SELECT coalesce(s.hotel_id, b.hotel_id) AS hotel_id, coalesce(s.considered_date, b.considered_date) AS considered_date,
       s.snapshot_rooms, s.snapshot_occ, b.booking_rooms, b.booking_occ,
       b.booking_rooms - s.snapshot_rooms AS rooms_gap
FROM s FULL OUTER JOIN b ON s.hotel_id = b.hotel_id AND s.considered_date = b.considered_date
