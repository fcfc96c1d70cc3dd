-- uses: dims_latest
SELECT circuit_id, name AS circuit_name, location, country FROM circuits_t c
WHERE circuit_id < 70 AND EXISTS (SELECT 1 FROM races_t r WHERE r.race_year = 2019 AND r.circuit_id = c.circuit_id)
