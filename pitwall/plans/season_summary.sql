-- uses: race_results_state
SELECT count(race_name) AS result_rows, count(DISTINCT race_name) AS distinct_race_names,
       sum(CAST(points AS DOUBLE)) AS total_points
FROM race_results_t WHERE race_year = 2020
