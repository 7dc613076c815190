-- uses: booking_kpis
-- After all reservations have arrived the stream holds exactly the batch KPIs.
SELECT * FROM booking_kpis
