WITH
r AS (SELECT DISTINCT ON (reference) * FROM reading WHERE id IS NOT NULL AND datetime IS NOT NULL),
labelled AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, datetime, TIMESTAMP '1970-01-01') AS window_start,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS v, max(datetime) OVER (PARTITION BY id) AS hi
  FROM r),
members AS (
  SELECT * FROM labelled
  WHERE datetime <= window_start + INTERVAL 295 SECOND AND window_start + INTERVAL 295 SECOND <= hi),
box AS (
  SELECT id, window_start, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM members GROUP BY id, window_start HAVING count(*) >= 54),
fences AS (
  SELECT id, window_start, round(q1 - 1.5 * (q3 - q1), 9) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 9) AS upper_fence
  FROM box)
SELECT reference, id, datetime, temperature, window_start, lower_fence, upper_fence
FROM members JOIN fences USING (id, window_start)
WHERE round(v, 9) < lower_fence OR round(v, 9) > upper_fence
