-- uses: qualifying_state, results_state
SELECT q.race_id, q.driver_id, q.position AS qualifying_position, r.grid, r.position AS finish_position,
       q.position - r.position AS places_gained
FROM qualifying_t q JOIN results_t r ON r.race_id = q.race_id AND r.driver_id = q.driver_id
