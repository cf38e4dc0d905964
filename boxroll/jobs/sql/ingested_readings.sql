WITH
r AS (SELECT DISTINCT ON (reference) * FROM reading)
SELECT reference, id, datetime, temperature FROM r WHERE id IS NOT NULL AND datetime IS NOT NULL
