-- uses: calc_state
SELECT driver_name, count(*) AS total_races, count(*) FILTER (WHERE position = 1) AS wins,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calc_t GROUP BY driver_name HAVING count(*) >= 50 ORDER BY wins DESC
