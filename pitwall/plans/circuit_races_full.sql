-- uses: dims_latest
SELECT c.circuit_id, c.name AS circuit_name, c.location, c.country, r.race_id, r.name AS race_name, r.round
FROM (SELECT * FROM circuits_t WHERE circuit_id < 70) c
FULL JOIN (SELECT * FROM races_t WHERE race_year = 2019) r ON c.circuit_id = r.circuit_id
