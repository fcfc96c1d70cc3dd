pit_stops_t AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop
                                     ORDER BY file_date DESC, lap NULLS FIRST, time NULLS FIRST,
                                              duration NULLS FIRST, milliseconds NULLS FIRST) AS rn
        FROM raw_pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)
  WHERE rn = 1)
