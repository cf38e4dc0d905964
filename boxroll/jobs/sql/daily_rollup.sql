WITH
in3 AS (SELECT reference, id, epoch_us(datetime) AS us, average, variance, minimum, first_quartile, median, third_quartile, maximum FROM summary WHERE type = 2),
c3 AS (SELECT *, us <= ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) + 82800000000 AS mem, ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) AS fl, CASE WHEN us <= ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) + 82800000000 THEN ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) ELSE ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) + 86400000000 END AS cb FROM in3),
h3 AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 86400000000) + 86400000000) % 86400000000) AS first_b, ((max(us) - 82800000000) - (((max(us) - 82800000000) % 86400000000) + 86400000000) % 86400000000) AS last_b FROM in3 GROUP BY id),
n3 AS (SELECT c3.id, c3.fl AS us, CAST(round(CAST(avg(average) AS DECIMAL(38,9)), 1) AS DOUBLE) AS average, CAST(round(CAST(avg(variance) AS DECIMAL(38,9)), 1) AS DOUBLE) AS variance, min(minimum) AS minimum, CAST(round(CAST(avg(first_quartile) AS DECIMAL(38,9)), 1) AS DOUBLE) AS first_quartile, CAST(round(CAST(avg(median) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median, CAST(round(CAST(avg(third_quartile) AS DECIMAL(38,9)), 1) AS DOUBLE) AS third_quartile, max(maximum) AS maximum, CAST(3 AS TINYINT) AS type FROM c3 JOIN h3 ON c3.id = h3.id WHERE c3.mem GROUP BY c3.id, c3.fl, h3.hi HAVING count(*) >= 22 AND count(*) > 0 AND c3.fl + 82800000000 <= h3.hi)
SELECT make_timestamp(us) AS datetime, id, average, variance, minimum, first_quartile, median, third_quartile, maximum, type FROM n3
