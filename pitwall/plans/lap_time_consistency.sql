-- uses: lap_times_state
SELECT race_id, driver_id, count(milliseconds) AS timed_laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, stddev_samp(milliseconds) AS stddev_ms
FROM lap_times_t WHERE milliseconds IS NOT NULL GROUP BY race_id, driver_id
