-- uses: results_state, dims_latest
SELECT ra.race_year, CAST(count(DISTINCT r.driver_id) AS DOUBLE) AS drivers
FROM results_t r JOIN races_t ra ON ra.race_id = r.race_id GROUP BY ra.race_year
