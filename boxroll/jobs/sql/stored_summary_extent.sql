SELECT type, id, min(datetime) AS lo, max(datetime) AS hi, count(*) AS n_rows FROM summary GROUP BY type, id
