WITH
r AS (SELECT DISTINCT ON (reference) * FROM reading)
SELECT reference, id, datetime, temperature FROM r WHERE datetime IS NOT NULL AND epoch_us(datetime) > ((epoch_us(datetime)) - (((epoch_us(datetime)) % 300000000) + 300000000) % 300000000) + 295000000
