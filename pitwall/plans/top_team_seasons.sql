-- uses: calc_state
WITH ranking AS (
  SELECT team_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS team_rank
  FROM calc_t GROUP BY race_year, team_name)
SELECT race_year, team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc_t
WHERE EXISTS (SELECT 1 FROM ranking k WHERE k.team_rank <= 10 AND k.team_name IS NOT DISTINCT FROM calc_t.team_name)
GROUP BY race_year, team_name ORDER BY race_year, avg_points DESC
