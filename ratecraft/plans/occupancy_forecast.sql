-- uses: booking_state_intervals
-- Each future stay date beside all past dates of its weekday, compared at the same lead.
WITH now AS (
  SELECT company_id, considered_date, CAST(considered_date - DATE '2024-07-01' AS INTEGER) AS lead, no_rooms AS rooms_now
  FROM booking_state_intervals
  WHERE considered_date >= DATE '2024-07-01' AND valid_from <= DATE '2024-07-01'
    AND coalesce(valid_to, DATE '9999-01-01') >= DATE '2024-07-01' AND no_rooms IS NOT NULL
),
final AS (
  SELECT company_id, considered_date, no_rooms FROM booking_state_intervals
  WHERE considered_date >= DATE '2024-07-01' - 364 AND considered_date < DATE '2024-07-01'
    AND valid_from BETWEEN considered_date AND DATE '2024-07-01'
    AND coalesce(valid_to, DATE '9999-01-01') >= DATE '2024-07-01' AND no_rooms IS NOT NULL
),
gains AS (
  SELECT n.company_id, n.considered_date, count(*) AS compared, avg(f.no_rooms - e.no_rooms) AS pickup
  FROM now n
  JOIN final f ON f.company_id = n.company_id AND isodow(f.considered_date) = isodow(n.considered_date)
  JOIN booking_state_intervals e ON e.company_id = f.company_id AND e.considered_date = f.considered_date
   AND f.considered_date - n.lead BETWEEN e.valid_from AND coalesce(e.valid_to, DATE '9999-01-01')
   AND e.no_rooms IS NOT NULL
  GROUP BY ALL
)
SELECT h.id AS hotel_id, n.considered_date, n.lead, n.rooms_now, coalesce(g.compared, 0) AS compared, g.pickup,
       CASE WHEN g.pickup IS NOT NULL THEN greatest(n.rooms_now + g.pickup, 0.0) END AS forecast_rooms
FROM now n JOIN hotel h ON h.company_id = n.company_id
LEFT JOIN gains g ON g.company_id = n.company_id AND g.considered_date = n.considered_date
