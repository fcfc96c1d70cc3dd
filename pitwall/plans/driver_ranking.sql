-- uses: calc_state
SELECT driver_name, total_races, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank,
       total_points, avg_points
FROM (SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
             avg(calculated_points) AS avg_points
      FROM calc_t GROUP BY driver_name HAVING count(*) >= 50)
