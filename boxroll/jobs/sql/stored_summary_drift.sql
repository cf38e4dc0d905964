SELECT id, type, datetime, count(*) AS copies,
       count(DISTINCT to_json({'average': average, 'variance': variance, 'minimum': minimum,
                               'first_quartile': first_quartile, 'median': median,
                               'third_quartile': third_quartile, 'maximum': maximum})) AS versions,
       min(average) AS average_low, max(average) AS average_high
FROM summary GROUP BY id, type, datetime HAVING count(*) >= 2
