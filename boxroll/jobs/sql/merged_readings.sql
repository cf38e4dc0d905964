SELECT DISTINCT ON (reference) reference, id, datetime, temperature FROM (SELECT * FROM reading UNION ALL SELECT * FROM reading_next)
