-- uses: pit_stops_state
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_pit_ms,
       max(milliseconds) AS longest_pit_ms, max(lap) AS last_stop_lap
FROM pit_stops_t GROUP BY race_id, driver_id
