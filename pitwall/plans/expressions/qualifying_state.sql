qualifying_t AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
         number, position, q1, q2, q3
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC, qualifyId) AS rn
        FROM raw_qualifying WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
  WHERE rn = 1)
