-- uses: lap_times_state
SELECT driver_id, count(*) AS laps_completed, count(*) FILTER (WHERE position = 1) AS laps_led,
       count(DISTINCT race_id) AS races
FROM lap_times_t GROUP BY driver_id
