-- uses: latest_snapshot, master_room_rates, holiday_peak
-- Latest hotel-total KPIs per hotel and stay date of 2023-2024 with master-room rates and peak power.
SELECT h.id AS hotel_id, l.considered_date, l.net_room_revenue, l.no_rooms, l.inventory_rooms,
       l.cf_occ / 100 AS cf_occ, l.cf_adr_by_room,
       round(CASE WHEN l.inventory_rooms = 0 THEN l.net_room_revenue
                  WHEN l.net_room_revenue = 0 THEN 0
                  ELSE l.net_room_revenue / l.inventory_rooms END) AS revpar,
       CAST(l.considered_date - DATE '2024-07-01' AS INTEGER) AS days_prior,
       r.base_price, r.min_price, r.max_price,
       p.power AS holiday_power
FROM latest_snapshot l
JOIN hotel h ON h.company_id = l.company_id
LEFT JOIN master_room_rates r ON r.hotel_id = h.id AND r.base_date = l.considered_date
LEFT JOIN holiday_peak p ON p.hotel_id = h.id AND p.date_actual = l.considered_date
