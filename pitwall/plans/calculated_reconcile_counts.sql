-- uses: dims_latest, results_state
SELECT count(*) FILTER (WHERE r.file_date = '2021-04-18') AS batch_rows, count(*) AS table_rows
FROM results_t r
JOIN drivers_t d ON d.driver_id = r.driver_id
JOIN constructors_t t ON t.constructor_id = r.constructor_id
JOIN races_t ra ON ra.race_id = r.race_id
WHERE r.position BETWEEN 1 AND 10
