WITH {{results}}
SELECT line_id, CASE WHEN {{integer minutes}} BETWEEN 1 AND 720 THEN {{integer minutes}} END AS known_minutes,
       CASE WHEN known_minutes IS NULL THEN 'fill' WHEN day < DATE '2023-01-01' THEN 'train' ELSE 'test' END AS row_use
FROM results
