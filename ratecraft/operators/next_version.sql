-- The next price-history version: greatest stored version + 1, or 1.
SELECT CAST(coalesce(max(version), 0) + 1 AS BIGINT) AS version FROM hotel_dynamic_price
