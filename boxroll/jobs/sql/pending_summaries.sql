WITH
in2 AS (SELECT reference, id, epoch_us(datetime) AS us, average, variance, minimum, first_quartile, median, third_quartile, maximum FROM summary WHERE type = 1),
c2 AS (SELECT *, us <= ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) + 3300000000 AS mem, ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) AS fl, CASE WHEN us <= ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) + 3300000000 THEN ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) ELSE ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) + 3600000000 END AS cb FROM in2),
h2 AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 3600000000) + 3600000000) % 3600000000) AS first_b, ((max(us) - 3300000000) - (((max(us) - 3300000000) % 3600000000) + 3600000000) % 3600000000) AS last_b FROM in2 GROUP BY id),
k2 AS (SELECT id, CAST(2 AS TINYINT) AS type, last_b + 3300000000 AS cut FROM h2 WHERE last_b >= first_b),
p2 AS (SELECT i.reference, make_timestamp(i.us) AS datetime, i.id, average, variance, minimum, first_quartile, median, third_quartile, maximum, CAST(1 AS TINYINT) AS type FROM in2 i LEFT JOIN k2 ON i.id = k2.id WHERE k2.cut IS NULL OR i.us > k2.cut),
in3 AS (SELECT reference, id, epoch_us(datetime) AS us, average, variance, minimum, first_quartile, median, third_quartile, maximum FROM summary WHERE type = 2),
c3 AS (SELECT *, us <= ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) + 82800000000 AS mem, ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) AS fl, CASE WHEN us <= ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) + 82800000000 THEN ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) ELSE ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) + 86400000000 END AS cb FROM in3),
h3 AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 86400000000) + 86400000000) % 86400000000) AS first_b, ((max(us) - 82800000000) - (((max(us) - 82800000000) % 86400000000) + 86400000000) % 86400000000) AS last_b FROM in3 GROUP BY id),
k3 AS (SELECT id, CAST(3 AS TINYINT) AS type, last_b + 82800000000 AS cut FROM h3 WHERE last_b >= first_b),
p3 AS (SELECT i.reference, make_timestamp(i.us) AS datetime, i.id, average, variance, minimum, first_quartile, median, third_quartile, maximum, CAST(2 AS TINYINT) AS type FROM in3 i LEFT JOIN k3 ON i.id = k3.id WHERE k3.cut IS NULL OR i.us > k3.cut)
SELECT * FROM p2 UNION ALL SELECT * FROM p3
