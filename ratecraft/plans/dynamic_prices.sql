-- uses: priced_rows
-- Flagship: index and bounded price per hotel and stay date from 2024-07-01 on.
SELECT * FROM priced_rows WHERE considered_date >= DATE '2024-07-01'
