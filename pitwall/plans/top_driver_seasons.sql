-- uses: calc_state
WITH ranking AS (
  SELECT driver_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS driver_rank
  FROM calc_t GROUP BY driver_name HAVING count(*) >= 50)
SELECT race_year, driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc_t
WHERE EXISTS (SELECT 1 FROM ranking k WHERE k.driver_rank <= 10 AND k.driver_name IS NOT DISTINCT FROM calc_t.driver_name)
GROUP BY race_year, driver_name ORDER BY race_year, avg_points DESC
