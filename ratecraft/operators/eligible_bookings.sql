-- uses: booking_lines
-- Lines not cancelled, not complimentary (NULL offer dropped) and not in a no-show room type.
SELECT * FROM booking_lines
WHERE status IS DISTINCT FROM 'CANCELED'
  AND special_offer IS NOT NULL AND special_offer <> 'Complimentary'
  AND category IS DISTINCT FROM 'no_show'
