SELECT id, datetime, count(DISTINCT reference) AS refs, count(*) AS rows, count(DISTINCT CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS temperatures FROM reading WHERE id IS NOT NULL AND datetime IS NOT NULL GROUP BY id, datetime HAVING count(DISTINCT reference) >= 2
