-- uses: calc_state
SELECT race_year, team_name, total_races, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank,
       total_points, avg_points
FROM (SELECT race_year, team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
             avg(calculated_points) AS avg_points
      FROM calc_t GROUP BY race_year, team_name)
