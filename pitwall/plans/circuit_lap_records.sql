-- uses: lap_times_state, dims_latest
SELECT circuit_id, driver_id, race_id, race_year, lap, milliseconds FROM (
  SELECT ra.circuit_id, l.driver_id, l.race_id, ra.race_year, l.lap, l.milliseconds,
         min(l.milliseconds) OVER (PARTITION BY ra.circuit_id) AS m
  FROM lap_times_t l JOIN races_t ra ON ra.race_id = l.race_id
  WHERE l.milliseconds IS NOT NULL)
WHERE milliseconds = m
