WITH
p AS (SELECT id, datetime, lag(datetime) OVER (PARTITION BY id ORDER BY datetime) AS prev
      FROM reading WHERE id IS NOT NULL AND datetime IS NOT NULL)
SELECT id, prev AS gap_from, datetime AS gap_to, (epoch_us(datetime) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM p WHERE prev IS NOT NULL AND epoch_us(datetime) - epoch_us(prev) > 600000000
