WITH
r AS (SELECT DISTINCT ON (reference) * FROM reading),
in1 AS (SELECT CAST(NULL AS BIGINT) AS reference, id, epoch_us(datetime) AS us, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS v FROM r WHERE id IS NOT NULL AND datetime IS NOT NULL),
c1 AS (SELECT *, us <= ((us) - (((us) % 300000000) + 300000000) % 300000000) + 295000000 AS mem, ((us) - (((us) % 300000000) + 300000000) % 300000000) AS fl, CASE WHEN us <= ((us) - (((us) % 300000000) + 300000000) % 300000000) + 295000000 THEN ((us) - (((us) % 300000000) + 300000000) % 300000000) ELSE ((us) - (((us) % 300000000) + 300000000) % 300000000) + 300000000 END AS cb FROM in1),
h1 AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 300000000) + 300000000) % 300000000) AS first_b, ((max(us) - 295000000) - (((max(us) - 295000000) % 300000000) + 300000000) % 300000000) AS last_b FROM in1 GROUP BY id),
k1 AS (SELECT id, CAST(1 AS TINYINT) AS type, last_b + 295000000 AS cut FROM h1 WHERE last_b >= first_b),
pr AS (SELECT r.* FROM r LEFT JOIN k1 ON r.id = k1.id WHERE r.id IS NULL OR r.datetime IS NULL OR k1.cut IS NULL OR epoch_us(r.datetime) > k1.cut),
w AS (SELECT id, min(datetime) AS oldest_pending, count(*) AS pending_readings FROM pr WHERE id IS NOT NULL AND datetime IS NOT NULL GROUP BY id),
l AS (SELECT id, max(datetime) AS latest_reading FROM reading WHERE id IS NOT NULL GROUP BY id)
SELECT w.id, w.oldest_pending, l.latest_reading, (epoch_us(l.latest_reading) - epoch_us(w.oldest_pending)) / 1e6 AS pending_seconds, w.pending_readings FROM w JOIN l ON w.id = l.id
