-- uses: race_results_state
SELECT race_year, driver_name, total_points, races,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS rank
FROM (SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points,
             count(DISTINCT race_name) AS races
      FROM race_results_t WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name)
