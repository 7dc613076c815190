-- The stay-date calendar: every day from 2023-01-01 to 2024-12-31.
SELECT CAST(d AS DATE) AS day
FROM unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS t(d)
