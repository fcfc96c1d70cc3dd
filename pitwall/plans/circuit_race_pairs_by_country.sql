-- uses: dims_latest
SELECT r.race_id, r.name AS race_name, h.country, c.circuit_id, c.name AS circuit_name
FROM races_t r JOIN circuits_t h ON h.circuit_id = r.circuit_id JOIN circuits_t c ON c.country = h.country
WHERE r.race_year = 2019 AND c.circuit_id < 70
