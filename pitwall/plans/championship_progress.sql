-- uses: results_state
WITH scored AS (
  SELECT ra.year AS race_year, ra.date AS race_date, r.driver_id, sum(coalesce(CAST(r.points AS DOUBLE), 0)) AS points,
         count(*) FILTER (WHERE r.position = 1) AS won
  FROM results_t r JOIN (SELECT DISTINCT raceId, year, date FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)) ra ON ra.raceId = r.race_id
  WHERE ra.year IS NOT NULL AND ra.date IS NOT NULL GROUP BY ALL),
totals AS (
  SELECT d.race_year, d.race_date, s.driver_id, sum(s.points) AS total_points, CAST(sum(s.won) AS BIGINT) AS wins
  FROM (SELECT DISTINCT race_year, race_date FROM scored) d JOIN scored s ON s.race_year = d.race_year AND s.race_date <= d.race_date
  GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY race_year, race_date ORDER BY total_points DESC, wins DESC) AS rank,
       max(total_points) OVER (PARTITION BY race_year, race_date) - total_points AS points_behind
FROM totals
