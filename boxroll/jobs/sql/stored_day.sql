SELECT * FROM summary WHERE type = 2 AND datetime BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-03-02 23:59:59.999999'
