-- uses: results_state, dims_latest
SELECT r.driver_id, any_value(d.name) AS driver_name, min(ra.race_year) AS first_season,
       max(ra.race_year) AS last_season, count(*) AS starts,
       count(*) FILTER (WHERE r.position = 1) AS wins,
       count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS podiums,
       count(r.position) AS classified, sum(CAST(r.points AS DOUBLE)) AS total_points
FROM results_t r
LEFT JOIN races_t ra ON ra.race_id = r.race_id
LEFT JOIN drivers_t d ON d.driver_id = r.driver_id
GROUP BY r.driver_id
