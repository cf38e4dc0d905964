SELECT id, min(datetime) AS lo, max(datetime) AS hi, count(*) AS n_rows FROM (SELECT DISTINCT ON (reference) * FROM reading) WHERE id IS NOT NULL AND datetime IS NOT NULL GROUP BY id
