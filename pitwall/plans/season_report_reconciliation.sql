-- uses: driver_standings_state, constructor_standings_state, calc_state
SELECT race_year, coalesce(result_rows, 0) AS result_rows, result_points, driver_points, team_points,
       coalesce(result_wins, 0) AS result_wins, coalesce(driver_wins, 0) AS driver_wins, coalesce(team_wins, 0) AS team_wins,
       coalesce(top_ten, 0) AS top_ten, coalesce(scored, 0) AS scored
FROM (SELECT DISTINCT race_year FROM (SELECT race_year FROM race_results_t UNION ALL SELECT race_year FROM calc_t))
LEFT JOIN (SELECT race_year AS y, count(*) AS result_rows, sum(CAST(points AS DOUBLE)) AS result_points,
                  count(*) FILTER (WHERE position = 1) AS result_wins,
                  count(*) FILTER (WHERE position BETWEEN 1 AND 10) AS top_ten
           FROM race_results_t GROUP BY 1) r ON r.y IS NOT DISTINCT FROM race_year
LEFT JOIN (SELECT race_year AS y, sum(total_points) AS driver_points, CAST(sum(wins) AS BIGINT) AS driver_wins
           FROM driver_standings_t GROUP BY 1) d ON d.y IS NOT DISTINCT FROM race_year
LEFT JOIN (SELECT race_year AS y, sum(total_points) AS team_points, CAST(sum(wins) AS BIGINT) AS team_wins
           FROM constructor_standings_t GROUP BY 1) t ON t.y IS NOT DISTINCT FROM race_year
LEFT JOIN (SELECT race_year AS y, count(*) AS scored FROM calc_t GROUP BY 1) c ON c.y IS NOT DISTINCT FROM race_year
