-- uses: dims_latest, results_state
calc_t AS (
  SELECT ra.race_year, t.name AS team_name, r.driver_id, d.name AS driver_name, r.race_id, r.position,
         CAST(trunc(r.points) AS INTEGER) AS points, 11 - r.position AS calculated_points,
         CAST(NULL AS TIMESTAMP) AS created_date, CAST(NULL AS TIMESTAMP) AS updated_date
  FROM results_t r
  JOIN drivers_t d ON d.driver_id = r.driver_id
  JOIN constructors_t t ON t.constructor_id = r.constructor_id
  JOIN races_t ra ON ra.race_id = r.race_id
  WHERE r.position BETWEEN 1 AND 10)
