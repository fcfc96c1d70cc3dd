-- uses: results_state, dims_latest
WITH c AS (
  SELECT r.race_id, r.driver_id, r.constructor_id, r.position, ra.race_year
  FROM results_t r JOIN races_t ra ON ra.race_id = r.race_id WHERE r.position IS NOT NULL)
SELECT a.race_year, a.constructor_id, a.driver_id, count(*) AS shared_races,
       count(*) FILTER (WHERE a.position < ALL (SELECT b.position FROM c b
                                                WHERE b.race_id = a.race_id AND b.constructor_id = a.constructor_id
                                                  AND b.driver_id <> a.driver_id)) AS ahead
FROM c a
WHERE EXISTS (SELECT 1 FROM c b WHERE b.race_id = a.race_id AND b.constructor_id = a.constructor_id
                                  AND b.driver_id <> a.driver_id)
GROUP BY a.race_year, a.constructor_id, a.driver_id
