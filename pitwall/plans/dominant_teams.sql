-- uses: calc_state
SELECT team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc_t WHERE race_year BETWEEN 2010 AND 2020
GROUP BY team_name HAVING count(*) >= 100 ORDER BY avg_points DESC
