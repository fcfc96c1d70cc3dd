-- uses: dims_latest, results_state, qualifying_state, lap_times_state, pit_stops_state
SELECT r.race_id, r.driver_id, ra.name AS race_name, ra.race_timestamp, c.name AS circuit_name, d.name AS driver_name,
       t.name AS team, r.grid, r.position, q.position AS qualifying_position,
       (SELECT count(*) FROM lap_times_t l WHERE l.race_id = r.race_id AND l.driver_id = r.driver_id) AS laps,
       (SELECT count(*) FROM pit_stops_t p WHERE p.race_id = r.race_id AND p.driver_id = r.driver_id) AS stops
FROM results_t r
LEFT JOIN races_t ra USING (race_id)
LEFT JOIN circuits_t c USING (circuit_id)
LEFT JOIN drivers_t d ON d.driver_id = r.driver_id
LEFT JOIN constructors_t t ON t.constructor_id = r.constructor_id
LEFT JOIN qualifying_t q ON q.race_id = r.race_id AND q.driver_id = r.driver_id
