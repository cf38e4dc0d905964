WITH
r AS (SELECT DISTINCT ON (reference) * FROM reading),
in1 AS (SELECT CAST(NULL AS BIGINT) AS reference, id, epoch_us(datetime) AS us, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS v FROM r WHERE id IS NOT NULL AND datetime IS NOT NULL),
c1 AS (SELECT *, us <= ((us) - (((us) % 300000000) + 300000000) % 300000000) + 295000000 AS mem, ((us) - (((us) % 300000000) + 300000000) % 300000000) AS fl, CASE WHEN us <= ((us) - (((us) % 300000000) + 300000000) % 300000000) + 295000000 THEN ((us) - (((us) % 300000000) + 300000000) % 300000000) ELSE ((us) - (((us) % 300000000) + 300000000) % 300000000) + 300000000 END AS cb FROM in1),
h1 AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 300000000) + 300000000) % 300000000) AS first_b, ((max(us) - 295000000) - (((max(us) - 295000000) % 300000000) + 300000000) % 300000000) AS last_b FROM in1 GROUP BY id),
g1 AS (SELECT id, unnest(range(first_b, last_b + 1, 300000000)) AS b FROM h1 WHERE last_b >= first_b)
SELECT id, make_timestamp(b) AS window_start, make_timestamp(b + 295000000) AS window_end FROM g1
