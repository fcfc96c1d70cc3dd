-- uses: driver_standings_state
SELECT race_year, driver_name, driver_nationality, total_points, rank,
       max(total_points) OVER (PARTITION BY race_year) - total_points AS points_behind
FROM driver_standings_t
