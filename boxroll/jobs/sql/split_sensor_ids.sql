WITH
r AS (SELECT DISTINCT ON (reference) * FROM reading),
per_id AS (SELECT id, count(*) AS n_rows FROM r WHERE id IS NOT NULL AND datetime IS NOT NULL GROUP BY id),
keyed AS (SELECT lower(trim(id)) AS key, id, n_rows, count(*) OVER (PARTITION BY lower(trim(id))) AS ids FROM per_id)
SELECT key, id, n_rows FROM keyed WHERE ids > 1
