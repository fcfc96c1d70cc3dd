-- uses: results_state
SELECT race_id, count(*) AS rows FROM results_t GROUP BY race_id ORDER BY race_id DESC
