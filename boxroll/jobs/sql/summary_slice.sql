SELECT * FROM summary WHERE id = 'unassigned-0000' AND type = 3 AND datetime BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-02-28 23:59:59.999999'
