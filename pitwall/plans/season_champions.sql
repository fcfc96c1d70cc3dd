-- uses: driver_standings_state
SELECT race_year, driver_name, driver_nationality, total_points, wins FROM driver_standings_t WHERE rank = 1
