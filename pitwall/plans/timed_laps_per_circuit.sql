-- uses: lap_times_state, dims_latest
SELECT ra.circuit_id, l.milliseconds
FROM lap_times_t l JOIN races_t ra ON ra.race_id = l.race_id WHERE l.milliseconds IS NOT NULL
