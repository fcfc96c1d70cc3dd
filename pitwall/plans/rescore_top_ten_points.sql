-- uses: results_state
SELECT race_id, driver_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM results_t
