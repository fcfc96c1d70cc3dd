WITH supplied AS (
  SELECT file_date, raceId, driverId,
         {'constructor_id': constructorId, 'fastest_lap': fastestLap, 'fastest_lap_speed': fastestLapSpeed, 'fastest_lap_time': fastestLapTime,
          'grid': grid, 'laps': laps, 'milliseconds': milliseconds, 'number': number, 'points': points, 'position': position,
          'position_order': positionOrder, 'position_text': positionText, 'rank': rank, 'time': time} AS v
  FROM raw_results WHERE raceId IS NOT NULL AND driverId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY resultId) = 1),
pairs AS (SELECT *, lag(v) OVER (PARTITION BY raceId, driverId ORDER BY file_date) AS o,
                 row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date) AS nth FROM supplied)
SELECT file_date, raceId AS race_id, driverId AS driver_id,
       list_filter([CASE WHEN v.constructor_id IS DISTINCT FROM o.constructor_id THEN 'constructor_id' END,
                    CASE WHEN v.fastest_lap IS DISTINCT FROM o.fastest_lap THEN 'fastest_lap' END,
                    CASE WHEN v.fastest_lap_speed IS DISTINCT FROM o.fastest_lap_speed THEN 'fastest_lap_speed' END,
                    CASE WHEN v.fastest_lap_time IS DISTINCT FROM o.fastest_lap_time THEN 'fastest_lap_time' END,
                    CASE WHEN v.grid IS DISTINCT FROM o.grid THEN 'grid' END,
                    CASE WHEN v.laps IS DISTINCT FROM o.laps THEN 'laps' END,
                    CASE WHEN v.milliseconds IS DISTINCT FROM o.milliseconds THEN 'milliseconds' END,
                    CASE WHEN v.number IS DISTINCT FROM o.number THEN 'number' END,
                    CASE WHEN v.points IS DISTINCT FROM o.points THEN 'points' END,
                    CASE WHEN v.position IS DISTINCT FROM o.position THEN 'position' END,
                    CASE WHEN v.position_order IS DISTINCT FROM o.position_order THEN 'position_order' END,
                    CASE WHEN v.position_text IS DISTINCT FROM o.position_text THEN 'position_text' END,
                    CASE WHEN v.rank IS DISTINCT FROM o.rank THEN 'rank' END,
                    CASE WHEN v.time IS DISTINCT FROM o.time THEN 'time' END], lambda c: c IS NOT NULL) AS changed,
       o.position AS old_position, v.position AS new_position, o.position_text AS old_position_text, v.position_text AS new_position_text,
       o.points AS old_points, v.points AS new_points
FROM pairs WHERE nth > 1 AND v IS DISTINCT FROM o
