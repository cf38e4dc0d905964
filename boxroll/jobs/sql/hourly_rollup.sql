WITH
in2 AS (SELECT reference, id, epoch_us(datetime) AS us, average, variance, minimum, first_quartile, median, third_quartile, maximum FROM summary WHERE type = 1),
c2 AS (SELECT *, us <= ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) + 3300000000 AS mem, ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) AS fl, CASE WHEN us <= ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) + 3300000000 THEN ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) ELSE ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) + 3600000000 END AS cb FROM in2),
h2 AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 3600000000) + 3600000000) % 3600000000) AS first_b, ((max(us) - 3300000000) - (((max(us) - 3300000000) % 3600000000) + 3600000000) % 3600000000) AS last_b FROM in2 GROUP BY id),
n2 AS (SELECT c2.id, c2.fl AS us, CAST(round(CAST(avg(average) AS DECIMAL(38,9)), 1) AS DOUBLE) AS average, CAST(round(CAST(avg(variance) AS DECIMAL(38,9)), 1) AS DOUBLE) AS variance, min(minimum) AS minimum, CAST(round(CAST(avg(first_quartile) AS DECIMAL(38,9)), 1) AS DOUBLE) AS first_quartile, CAST(round(CAST(avg(median) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median, CAST(round(CAST(avg(third_quartile) AS DECIMAL(38,9)), 1) AS DOUBLE) AS third_quartile, max(maximum) AS maximum, CAST(2 AS TINYINT) AS type FROM c2 JOIN h2 ON c2.id = h2.id WHERE c2.mem GROUP BY c2.id, c2.fl, h2.hi HAVING count(*) >= 11 AND count(*) > 0 AND c2.fl + 3300000000 <= h2.hi)
SELECT make_timestamp(us) AS datetime, id, average, variance, minimum, first_quartile, median, third_quartile, maximum, type FROM n2
