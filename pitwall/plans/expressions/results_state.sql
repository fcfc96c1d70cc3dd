results_t AS (
  SELECT resultId AS result_id, driverId AS driver_id, constructorId AS constructor_id, number, grid,
         position, positionText AS position_text, positionOrder AS position_order, points, laps,
         time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date, raceId AS race_id
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC, resultId) AS rn
        FROM raw_results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
  WHERE rn = 1)
