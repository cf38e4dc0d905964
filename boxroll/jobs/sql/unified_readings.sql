WITH
r AS (SELECT DISTINCT ON (reference) * FROM reading),
spelled AS (
  SELECT id, count(*) AS n FROM r WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT DISTINCT id, 0 FROM summary WHERE id IS NOT NULL),
chosen AS (
  SELECT id, first_value(id) OVER (PARTITION BY lower(trim(id, ' ')) ORDER BY n DESC, id) AS new_id FROM spelled)
SELECT reference, coalesce(c.new_id, r.id) AS id, datetime, temperature
FROM r LEFT JOIN (SELECT DISTINCT id, new_id FROM chosen) c ON r.id = c.id
