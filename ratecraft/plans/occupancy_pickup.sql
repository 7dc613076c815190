-- uses: occupancy_pace
-- Week pickup per hotel and future stay date, ranked per hotel with the largest gain first.
SELECT hotel_id, date_day, occupancy_rates, occupancy_rates_past,
       occupancy_rates - occupancy_rates_past AS pickup,
       CASE WHEN occupancy_rates - occupancy_rates_past IS NULL THEN NULL
            ELSE rank() OVER (PARTITION BY hotel_id ORDER BY occupancy_rates - occupancy_rates_past DESC NULLS LAST)
       END AS pickup_rank
FROM occupancy_pace
