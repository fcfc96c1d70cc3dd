-- uses: qualifying_state, dims_latest
WITH c AS (
  SELECT q.race_id, q.driver_id, q.constructor_id, q.position, ra.race_year
  FROM qualifying_t q JOIN races_t ra ON ra.race_id = q.race_id
  WHERE q.position IS NOT NULL AND q.constructor_id IS NOT NULL)
SELECT a.race_year, a.constructor_id, a.driver_id, count(*) AS shared_sessions,
       count(*) FILTER (WHERE a.position < ALL (SELECT b.position FROM c b
                                                WHERE b.race_id = a.race_id AND b.constructor_id = a.constructor_id
                                                  AND b.driver_id <> a.driver_id)) AS ahead
FROM c a
WHERE EXISTS (SELECT 1 FROM c b WHERE b.race_id = a.race_id AND b.constructor_id = a.constructor_id
                                  AND b.driver_id <> a.driver_id)
GROUP BY a.race_year, a.constructor_id, a.driver_id
