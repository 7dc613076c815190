-- uses: daily_demand, occupancy_pace
-- Daily demand with the week-old occupancy of the pace on the same hotel and date.
SELECT d.*, p.occupancy_rates_past AS cf_occ_previous_week
FROM daily_demand d
LEFT JOIN occupancy_pace p ON p.hotel_id = d.hotel_id AND p.date_day = d.considered_date
