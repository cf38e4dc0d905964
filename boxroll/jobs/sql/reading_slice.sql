SELECT reference, id, datetime, temperature FROM reading WHERE id = 'unassigned-0000' AND datetime BETWEEN TIMESTAMP '2026-03-03 11:00:00' AND TIMESTAMP '2026-03-03 11:30:00'
