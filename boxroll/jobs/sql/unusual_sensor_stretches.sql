WITH
r AS (SELECT DISTINCT ON (reference) * FROM reading WHERE id IS NOT NULL AND datetime IS NOT NULL),
labelled AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, datetime, TIMESTAMP '1970-01-01') AS window_start,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS v, max(datetime) OVER (PARTITION BY id) AS hi
  FROM r),
fresh AS (
  SELECT id, window_start, CAST(round(CAST(quantile_cont(v, 0.5) AS DECIMAL(38,9)), 1) AS DOUBLE) AS median
  FROM labelled
  WHERE datetime <= window_start + INTERVAL 295 SECOND AND window_start + INTERVAL 295 SECOND <= hi
  GROUP BY id, window_start HAVING count(*) >= 54),
days AS (
  SELECT id, reference, datetime, first_quartile AS q1, third_quartile AS q3 FROM summary
  WHERE type = 3 AND first_quartile IS NOT NULL AND third_quartile IS NOT NULL
    AND NOT isnan(first_quartile) AND NOT isnan(third_quartile)),
judged AS (
  SELECT f.*, q1, q3,
    row_number() OVER (PARTITION BY f.id, f.window_start ORDER BY d.datetime DESC, d.reference DESC) AS nth
  FROM fresh f JOIN days d ON d.id = f.id AND d.datetime + INTERVAL 1 DAY <= f.window_start),
sided AS (
  SELECT id, window_start, median,
    CASE WHEN median < round(q1 - 1.5 * (q3 - q1), 9) THEN 'below'
         WHEN median > round(q3 + 1.5 * (q3 - q1), 9) THEN 'above' END AS side
  FROM judged WHERE nth = 1),
marked AS (
  SELECT *, coalesce(lag(window_start) OVER w = window_start - INTERVAL 5 MINUTE AND lag(side) OVER w = side, false) AS goes_on
  FROM sided WHERE side IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY window_start)),
runs AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY window_start) AS run FROM marked)
SELECT id, min(window_start) AS start, max(window_start) + INTERVAL 5 MINUTE AS "end", side, count(*) AS windows,
  CASE WHEN side = 'below' THEN min(median) ELSE max(median) END AS peak
FROM runs GROUP BY id, side, run
