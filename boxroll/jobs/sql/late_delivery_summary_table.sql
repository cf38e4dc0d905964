WITH
r_a AS (SELECT DISTINCT ON (reference) * FROM reading),
in1_a AS (SELECT CAST(NULL AS BIGINT) AS reference, id, epoch_us(datetime) AS us, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS v FROM r_a WHERE id IS NOT NULL AND datetime IS NOT NULL),
c1_a AS (SELECT *, us <= ((us) - (((us) % 300000000) + 300000000) % 300000000) + 295000000 AS mem, ((us) - (((us) % 300000000) + 300000000) % 300000000) AS fl, CASE WHEN us <= ((us) - (((us) % 300000000) + 300000000) % 300000000) + 295000000 THEN ((us) - (((us) % 300000000) + 300000000) % 300000000) ELSE ((us) - (((us) % 300000000) + 300000000) % 300000000) + 300000000 END AS cb FROM in1_a),
h1_a AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 300000000) + 300000000) % 300000000) AS first_b, ((max(us) - 295000000) - (((max(us) - 295000000) % 300000000) + 300000000) % 300000000) AS last_b FROM in1_a GROUP BY id),
n1_a AS (SELECT c1_a.id, c1_a.fl AS us, CAST(round(CAST(avg(v) AS DECIMAL(38,9)), 1) AS DOUBLE) AS average, CAST(round(CAST(var_samp(v) AS DECIMAL(38,9)), 1) AS DOUBLE) AS variance, min(v) AS minimum, CAST(round(CAST(quantile_cont(v, 0.25) AS DECIMAL(38,9)), 1) AS DOUBLE) AS first_quartile, CAST(round(CAST(quantile_cont(v, 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median, CAST(round(CAST(quantile_cont(v, 0.75) AS DECIMAL(38,9)), 1) AS DOUBLE) AS third_quartile, max(v) AS maximum, CAST(1 AS TINYINT) AS type FROM c1_a JOIN h1_a ON c1_a.id = h1_a.id WHERE c1_a.mem GROUP BY c1_a.id, c1_a.fl, h1_a.hi HAVING count(*) >= 54 AND count(*) > 0 AND c1_a.fl + 295000000 <= h1_a.hi),
in2_a AS (SELECT reference, id, epoch_us(datetime) AS us, average, variance, minimum, first_quartile, median, third_quartile, maximum FROM summary WHERE type = 1 UNION ALL SELECT CAST(NULL AS BIGINT), id, us, average, variance, minimum, first_quartile, median, third_quartile, maximum FROM n1_a),
c2_a AS (SELECT *, us <= ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) + 3300000000 AS mem, ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) AS fl, CASE WHEN us <= ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) + 3300000000 THEN ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) ELSE ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) + 3600000000 END AS cb FROM in2_a),
h2_a AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 3600000000) + 3600000000) % 3600000000) AS first_b, ((max(us) - 3300000000) - (((max(us) - 3300000000) % 3600000000) + 3600000000) % 3600000000) AS last_b FROM in2_a GROUP BY id),
n2_a AS (SELECT c2_a.id, c2_a.fl AS us, CAST(round(CAST(avg(average) AS DECIMAL(38,9)), 1) AS DOUBLE) AS average, CAST(round(CAST(avg(variance) AS DECIMAL(38,9)), 1) AS DOUBLE) AS variance, min(minimum) AS minimum, CAST(round(CAST(avg(first_quartile) AS DECIMAL(38,9)), 1) AS DOUBLE) AS first_quartile, CAST(round(CAST(avg(median) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median, CAST(round(CAST(avg(third_quartile) AS DECIMAL(38,9)), 1) AS DOUBLE) AS third_quartile, max(maximum) AS maximum, CAST(2 AS TINYINT) AS type FROM c2_a JOIN h2_a ON c2_a.id = h2_a.id WHERE c2_a.mem GROUP BY c2_a.id, c2_a.fl, h2_a.hi HAVING count(*) >= 11 AND count(*) > 0 AND c2_a.fl + 3300000000 <= h2_a.hi),
in3_a AS (SELECT reference, id, epoch_us(datetime) AS us, average, variance, minimum, first_quartile, median, third_quartile, maximum FROM summary WHERE type = 2 UNION ALL SELECT CAST(NULL AS BIGINT), id, us, average, variance, minimum, first_quartile, median, third_quartile, maximum FROM n2_a),
c3_a AS (SELECT *, us <= ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) + 82800000000 AS mem, ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) AS fl, CASE WHEN us <= ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) + 82800000000 THEN ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) ELSE ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) + 86400000000 END AS cb FROM in3_a),
h3_a AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 86400000000) + 86400000000) % 86400000000) AS first_b, ((max(us) - 82800000000) - (((max(us) - 82800000000) % 86400000000) + 86400000000) % 86400000000) AS last_b FROM in3_a GROUP BY id),
n3_a AS (SELECT c3_a.id, c3_a.fl AS us, CAST(round(CAST(avg(average) AS DECIMAL(38,9)), 1) AS DOUBLE) AS average, CAST(round(CAST(avg(variance) AS DECIMAL(38,9)), 1) AS DOUBLE) AS variance, min(minimum) AS minimum, CAST(round(CAST(avg(first_quartile) AS DECIMAL(38,9)), 1) AS DOUBLE) AS first_quartile, CAST(round(CAST(avg(median) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median, CAST(round(CAST(avg(third_quartile) AS DECIMAL(38,9)), 1) AS DOUBLE) AS third_quartile, max(maximum) AS maximum, CAST(3 AS TINYINT) AS type FROM c3_a JOIN h3_a ON c3_a.id = h3_a.id WHERE c3_a.mem GROUP BY c3_a.id, c3_a.fl, h3_a.hi HAVING count(*) >= 22 AND count(*) > 0 AND c3_a.fl + 82800000000 <= h3_a.hi),
k1_a AS (SELECT id, CAST(1 AS TINYINT) AS type, last_b + 295000000 AS cut FROM h1_a WHERE last_b >= first_b),
k2_a AS (SELECT id, CAST(2 AS TINYINT) AS type, last_b + 3300000000 AS cut FROM h2_a WHERE last_b >= first_b),
k3_a AS (SELECT id, CAST(3 AS TINYINT) AS type, last_b + 82800000000 AS cut FROM h3_a WHERE last_b >= first_b),
p2_a AS (SELECT i.reference, make_timestamp(i.us) AS datetime, i.id, average, variance, minimum, first_quartile, median, third_quartile, maximum, CAST(1 AS TINYINT) AS type FROM in2_a i LEFT JOIN k2_a ON i.id = k2_a.id WHERE k2_a.cut IS NULL OR i.us > k2_a.cut),
p3_a AS (SELECT i.reference, make_timestamp(i.us) AS datetime, i.id, average, variance, minimum, first_quartile, median, third_quartile, maximum, CAST(2 AS TINYINT) AS type FROM in3_a i LEFT JOIN k3_a ON i.id = k3_a.id WHERE k3_a.cut IS NULL OR i.us > k3_a.cut),
pr_a AS (SELECT r_a.* FROM r_a LEFT JOIN k1_a ON r_a.id = k1_a.id WHERE r_a.id IS NULL OR r_a.datetime IS NULL OR k1_a.cut IS NULL OR epoch_us(r_a.datetime) > k1_a.cut),
st_a AS (SELECT datetime, id, average, variance, minimum, first_quartile, median, third_quartile, maximum, type FROM summary WHERE type NOT IN (1, 2) UNION ALL SELECT make_timestamp(us) AS datetime, id, average, variance, minimum, first_quartile, median, third_quartile, maximum, type FROM n3_a UNION ALL SELECT datetime, id, average, variance, minimum, first_quartile, median, third_quartile, maximum, type FROM p2_a UNION ALL SELECT datetime, id, average, variance, minimum, first_quartile, median, third_quartile, maximum, type FROM p3_a),
sb AS (SELECT CAST(NULL AS BIGINT) AS reference, datetime, id, average, variance, minimum, first_quartile, median, third_quartile, maximum, type FROM st_a),
r_b AS (SELECT DISTINCT ON (reference) * FROM (SELECT reference, id, datetime, temperature FROM pr_a UNION ALL SELECT * FROM reading_next WHERE reference NOT IN (SELECT reference FROM reading))),
in1_b AS (SELECT CAST(NULL AS BIGINT) AS reference, id, epoch_us(datetime) AS us, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS v FROM r_b WHERE id IS NOT NULL AND datetime IS NOT NULL),
c1_b AS (SELECT *, us <= ((us) - (((us) % 300000000) + 300000000) % 300000000) + 295000000 AS mem, ((us) - (((us) % 300000000) + 300000000) % 300000000) AS fl, CASE WHEN us <= ((us) - (((us) % 300000000) + 300000000) % 300000000) + 295000000 THEN ((us) - (((us) % 300000000) + 300000000) % 300000000) ELSE ((us) - (((us) % 300000000) + 300000000) % 300000000) + 300000000 END AS cb FROM in1_b),
h1_b AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 300000000) + 300000000) % 300000000) AS first_b, ((max(us) - 295000000) - (((max(us) - 295000000) % 300000000) + 300000000) % 300000000) AS last_b FROM in1_b GROUP BY id),
n1_b AS (SELECT c1_b.id, c1_b.fl AS us, CAST(round(CAST(avg(v) AS DECIMAL(38,9)), 1) AS DOUBLE) AS average, CAST(round(CAST(var_samp(v) AS DECIMAL(38,9)), 1) AS DOUBLE) AS variance, min(v) AS minimum, CAST(round(CAST(quantile_cont(v, 0.25) AS DECIMAL(38,9)), 1) AS DOUBLE) AS first_quartile, CAST(round(CAST(quantile_cont(v, 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median, CAST(round(CAST(quantile_cont(v, 0.75) AS DECIMAL(38,9)), 1) AS DOUBLE) AS third_quartile, max(v) AS maximum, CAST(1 AS TINYINT) AS type FROM c1_b JOIN h1_b ON c1_b.id = h1_b.id WHERE c1_b.mem GROUP BY c1_b.id, c1_b.fl, h1_b.hi HAVING count(*) >= 54 AND count(*) > 0 AND c1_b.fl + 295000000 <= h1_b.hi),
in2_b AS (SELECT reference, id, epoch_us(datetime) AS us, average, variance, minimum, first_quartile, median, third_quartile, maximum FROM sb WHERE type = 1 UNION ALL SELECT CAST(NULL AS BIGINT), id, us, average, variance, minimum, first_quartile, median, third_quartile, maximum FROM n1_b),
c2_b AS (SELECT *, us <= ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) + 3300000000 AS mem, ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) AS fl, CASE WHEN us <= ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) + 3300000000 THEN ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) ELSE ((us) - (((us) % 3600000000) + 3600000000) % 3600000000) + 3600000000 END AS cb FROM in2_b),
h2_b AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 3600000000) + 3600000000) % 3600000000) AS first_b, ((max(us) - 3300000000) - (((max(us) - 3300000000) % 3600000000) + 3600000000) % 3600000000) AS last_b FROM in2_b GROUP BY id),
n2_b AS (SELECT c2_b.id, c2_b.fl AS us, CAST(round(CAST(avg(average) AS DECIMAL(38,9)), 1) AS DOUBLE) AS average, CAST(round(CAST(avg(variance) AS DECIMAL(38,9)), 1) AS DOUBLE) AS variance, min(minimum) AS minimum, CAST(round(CAST(avg(first_quartile) AS DECIMAL(38,9)), 1) AS DOUBLE) AS first_quartile, CAST(round(CAST(avg(median) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median, CAST(round(CAST(avg(third_quartile) AS DECIMAL(38,9)), 1) AS DOUBLE) AS third_quartile, max(maximum) AS maximum, CAST(2 AS TINYINT) AS type FROM c2_b JOIN h2_b ON c2_b.id = h2_b.id WHERE c2_b.mem GROUP BY c2_b.id, c2_b.fl, h2_b.hi HAVING count(*) >= 11 AND count(*) > 0 AND c2_b.fl + 3300000000 <= h2_b.hi),
in3_b AS (SELECT reference, id, epoch_us(datetime) AS us, average, variance, minimum, first_quartile, median, third_quartile, maximum FROM sb WHERE type = 2 UNION ALL SELECT CAST(NULL AS BIGINT), id, us, average, variance, minimum, first_quartile, median, third_quartile, maximum FROM n2_b),
c3_b AS (SELECT *, us <= ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) + 82800000000 AS mem, ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) AS fl, CASE WHEN us <= ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) + 82800000000 THEN ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) ELSE ((us) - (((us) % 86400000000) + 86400000000) % 86400000000) + 86400000000 END AS cb FROM in3_b),
h3_b AS (SELECT id, min(us) AS lo, max(us) AS hi, ((min(us)) - (((min(us)) % 86400000000) + 86400000000) % 86400000000) AS first_b, ((max(us) - 82800000000) - (((max(us) - 82800000000) % 86400000000) + 86400000000) % 86400000000) AS last_b FROM in3_b GROUP BY id),
n3_b AS (SELECT c3_b.id, c3_b.fl AS us, CAST(round(CAST(avg(average) AS DECIMAL(38,9)), 1) AS DOUBLE) AS average, CAST(round(CAST(avg(variance) AS DECIMAL(38,9)), 1) AS DOUBLE) AS variance, min(minimum) AS minimum, CAST(round(CAST(avg(first_quartile) AS DECIMAL(38,9)), 1) AS DOUBLE) AS first_quartile, CAST(round(CAST(avg(median) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median, CAST(round(CAST(avg(third_quartile) AS DECIMAL(38,9)), 1) AS DOUBLE) AS third_quartile, max(maximum) AS maximum, CAST(3 AS TINYINT) AS type FROM c3_b JOIN h3_b ON c3_b.id = h3_b.id WHERE c3_b.mem GROUP BY c3_b.id, c3_b.fl, h3_b.hi HAVING count(*) >= 22 AND count(*) > 0 AND c3_b.fl + 82800000000 <= h3_b.hi),
k1_b AS (SELECT id, CAST(1 AS TINYINT) AS type, last_b + 295000000 AS cut FROM h1_b WHERE last_b >= first_b),
k2_b AS (SELECT id, CAST(2 AS TINYINT) AS type, last_b + 3300000000 AS cut FROM h2_b WHERE last_b >= first_b),
k3_b AS (SELECT id, CAST(3 AS TINYINT) AS type, last_b + 82800000000 AS cut FROM h3_b WHERE last_b >= first_b),
p2_b AS (SELECT i.reference, make_timestamp(i.us) AS datetime, i.id, average, variance, minimum, first_quartile, median, third_quartile, maximum, CAST(1 AS TINYINT) AS type FROM in2_b i LEFT JOIN k2_b ON i.id = k2_b.id WHERE k2_b.cut IS NULL OR i.us > k2_b.cut),
p3_b AS (SELECT i.reference, make_timestamp(i.us) AS datetime, i.id, average, variance, minimum, first_quartile, median, third_quartile, maximum, CAST(2 AS TINYINT) AS type FROM in3_b i LEFT JOIN k3_b ON i.id = k3_b.id WHERE k3_b.cut IS NULL OR i.us > k3_b.cut),
pr_b AS (SELECT r_b.* FROM r_b LEFT JOIN k1_b ON r_b.id = k1_b.id WHERE r_b.id IS NULL OR r_b.datetime IS NULL OR k1_b.cut IS NULL OR epoch_us(r_b.datetime) > k1_b.cut),
st_b AS (SELECT datetime, id, average, variance, minimum, first_quartile, median, third_quartile, maximum, type FROM sb WHERE type NOT IN (1, 2) UNION ALL SELECT make_timestamp(us) AS datetime, id, average, variance, minimum, first_quartile, median, third_quartile, maximum, type FROM n3_b UNION ALL SELECT datetime, id, average, variance, minimum, first_quartile, median, third_quartile, maximum, type FROM p2_b UNION ALL SELECT datetime, id, average, variance, minimum, first_quartile, median, third_quartile, maximum, type FROM p3_b)
SELECT * FROM st_b
