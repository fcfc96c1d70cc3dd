-- uses: lap_times_state
SELECT race_id, driver_id, lap, milliseconds FROM (
  SELECT *, min(milliseconds) OVER (PARTITION BY race_id) AS m FROM lap_times_t WHERE milliseconds IS NOT NULL)
WHERE milliseconds = m
