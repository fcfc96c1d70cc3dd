-- uses: dims_latest, results_state
race_results_joined AS (
  SELECT r.race_id, ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
         c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, t.name AS team, r.grid, r.fastest_lap,
         r.time AS race_time, r.points, r.position, r.file_date,
         CAST(NULL AS TIMESTAMP) AS created_date
  FROM results_t r
  JOIN races_t ra ON ra.race_id = r.race_id
  JOIN circuits_t c ON c.circuit_id = ra.circuit_id
  JOIN drivers_t d ON d.driver_id = r.driver_id
  JOIN constructors_t t ON t.constructor_id = r.constructor_id),
race_results_t AS (
  SELECT * EXCLUDE (key_rows) FROM (
    SELECT *, count(*) OVER (PARTITION BY race_id, driver_name) AS key_rows FROM race_results_joined)
  WHERE driver_name IS NOT NULL AND key_rows = 1)
