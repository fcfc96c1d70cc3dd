-- uses: race_results_state
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number, driver_nationality, team, grid, fastest_lap, race_time, points, position, file_date FROM race_results_t
