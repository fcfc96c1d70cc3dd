-- uses: lap_times_state, pit_stops_state
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(milliseconds) AS mean_ms,
       CASE WHEN count(milliseconds) > 1 THEN regr_slope(milliseconds, lap) END AS ms_per_lap
FROM (SELECT l.*, CAST(1 + (SELECT count(DISTINCT p.lap) FROM pit_stops_t p
                            WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap < l.lap) AS INTEGER) AS stint
      FROM lap_times_t l WHERE l.race_id IN (SELECT race_id FROM pit_stops_t))
GROUP BY race_id, driver_id, stint
