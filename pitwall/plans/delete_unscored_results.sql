-- uses: results_state
SELECT race_id, driver_id, position, points FROM results_t WHERE position IS NULL OR position <= 10
