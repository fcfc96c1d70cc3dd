SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       file_date, reason
FROM (SELECT r.*,
        CASE WHEN r.raceId IS NULL OR r.driverId IS NULL THEN 'null_key'
             WHEN NOT EXISTS (SELECT 1 FROM raw_races x WHERE x.file_date = r.file_date AND x.raceId = r.raceId) THEN 'unknown_race'
             WHEN NOT EXISTS (SELECT 1 FROM raw_drivers x WHERE x.file_date = r.file_date AND x.driverId = r.driverId) THEN 'unknown_driver'
             WHEN r.constructorId IS NULL
                  OR NOT EXISTS (SELECT 1 FROM raw_constructors x WHERE x.file_date = r.file_date
                                                                  AND x.constructorId = r.constructorId) THEN 'unknown_team'
        END AS reason
      FROM raw_results r)
WHERE reason IS NOT NULL
