SELECT reference, id, datetime, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM reading
