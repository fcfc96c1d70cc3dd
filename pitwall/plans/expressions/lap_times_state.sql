lap_times_t AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap
                                     ORDER BY file_date DESC, raceId, driverId, lap, position NULLS FIRST,
                                              time NULLS FIRST, milliseconds NULLS FIRST) AS rn
        FROM raw_lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
  WHERE rn = 1)
