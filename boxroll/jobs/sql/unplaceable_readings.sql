WITH
r AS (SELECT DISTINCT ON (reference) * FROM reading)
SELECT reference, id, datetime, temperature, CASE WHEN id IS NULL THEN 'null_id' ELSE 'null_datetime' END AS reason FROM r WHERE id IS NULL OR datetime IS NULL
