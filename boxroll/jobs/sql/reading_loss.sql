WITH
r AS (SELECT DISTINCT ON (reference) * FROM reading),
in1 AS (SELECT CAST(NULL AS BIGINT) AS reference, id, epoch_us(datetime) AS us, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS v FROM r WHERE id IS NOT NULL AND datetime IS NOT NULL),
c1 AS (SELECT *, us <= ((us) - (((us) % 300000000) + 300000000) % 300000000) + 295000000 AS mem, ((us) - (((us) % 300000000) + 300000000) % 300000000) AS fl, CASE WHEN us <= ((us) - (((us) % 300000000) + 300000000) % 300000000) + 295000000 THEN ((us) - (((us) % 300000000) + 300000000) % 300000000) ELSE ((us) - (((us) % 300000000) + 300000000) % 300000000) + 300000000 END AS cb FROM in1),
h1 AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 300000000) + 300000000) % 300000000) AS first_b, ((max(us) - 295000000) - (((max(us) - 295000000) % 300000000) + 300000000) % 300000000) AS last_b FROM in1 GROUP BY id),
k1 AS (SELECT id, CAST(1 AS TINYINT) AS type, last_b + 295000000 AS cut FROM h1 WHERE last_b >= first_b),
w AS (SELECT c1.id, c1.cb, count(*) AS charged, count(*) FILTER (WHERE c1.mem) AS n FROM c1 JOIN k1 ON c1.id = k1.id WHERE c1.us <= k1.cut GROUP BY c1.id, c1.cb)
SELECT id, sum(charged)::BIGINT AS purged, sum(CASE WHEN n >= 54 THEN n ELSE 0 END)::BIGINT AS used, sum(CASE WHEN n < 54 THEN n ELSE 0 END)::BIGINT AS in_rejected, sum(charged - n)::BIGINT AS outside FROM w GROUP BY id
