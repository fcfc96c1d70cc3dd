-- uses: results_state
SELECT race_id, driver_id, result_id, position, points FROM results_t
