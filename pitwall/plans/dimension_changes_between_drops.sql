WITH drops AS (SELECT DISTINCT file_date FROM (
    SELECT file_date FROM raw_circuits UNION ALL SELECT file_date FROM raw_races
    UNION ALL SELECT file_date FROM raw_constructors UNION ALL SELECT file_date FROM raw_drivers)),
pairs AS (SELECT earlier, later FROM (
    SELECT lag(file_date) OVER (ORDER BY file_date) AS earlier, file_date AS later FROM drops) WHERE earlier IS NOT NULL)
SELECT 'raw_circuits' AS table_name, p.later AS file_date,
       (SELECT count(*) FROM raw_circuits n WHERE n.file_date = p.later
          AND NOT EXISTS (SELECT 1 FROM raw_circuits o WHERE o.file_date = p.earlier AND o.circuitId = n.circuitId)) AS added,
       (SELECT count(*) FROM raw_circuits o WHERE o.file_date = p.earlier
          AND NOT EXISTS (SELECT 1 FROM raw_circuits n WHERE n.file_date = p.later AND o.circuitId = n.circuitId)) AS removed,
       (SELECT count(*) FROM raw_circuits o JOIN raw_circuits n ON o.circuitId = n.circuitId
          WHERE o.file_date = p.earlier AND n.file_date = p.later AND NOT (o.circuitRef IS NOT DISTINCT FROM n.circuitRef AND o.name IS NOT DISTINCT FROM n.name AND o.location IS NOT DISTINCT FROM n.location AND o.country IS NOT DISTINCT FROM n.country AND o.lat IS NOT DISTINCT FROM n.lat AND o.lng IS NOT DISTINCT FROM n.lng AND o.alt IS NOT DISTINCT FROM n.alt AND o.url IS NOT DISTINCT FROM n.url)) AS changed
FROM pairs p
UNION ALL
SELECT 'raw_races' AS table_name, p.later AS file_date,
       (SELECT count(*) FROM raw_races n WHERE n.file_date = p.later
          AND NOT EXISTS (SELECT 1 FROM raw_races o WHERE o.file_date = p.earlier AND o.raceId = n.raceId)) AS added,
       (SELECT count(*) FROM raw_races o WHERE o.file_date = p.earlier
          AND NOT EXISTS (SELECT 1 FROM raw_races n WHERE n.file_date = p.later AND o.raceId = n.raceId)) AS removed,
       (SELECT count(*) FROM raw_races o JOIN raw_races n ON o.raceId = n.raceId
          WHERE o.file_date = p.earlier AND n.file_date = p.later AND NOT (o.year IS NOT DISTINCT FROM n.year AND o.round IS NOT DISTINCT FROM n.round AND o.circuitId IS NOT DISTINCT FROM n.circuitId AND o.name IS NOT DISTINCT FROM n.name AND o.date IS NOT DISTINCT FROM n.date AND o.time IS NOT DISTINCT FROM n.time AND o.url IS NOT DISTINCT FROM n.url)) AS changed
FROM pairs p
UNION ALL
SELECT 'raw_constructors' AS table_name, p.later AS file_date,
       (SELECT count(*) FROM raw_constructors n WHERE n.file_date = p.later
          AND NOT EXISTS (SELECT 1 FROM raw_constructors o WHERE o.file_date = p.earlier AND o.constructorId = n.constructorId)) AS added,
       (SELECT count(*) FROM raw_constructors o WHERE o.file_date = p.earlier
          AND NOT EXISTS (SELECT 1 FROM raw_constructors n WHERE n.file_date = p.later AND o.constructorId = n.constructorId)) AS removed,
       (SELECT count(*) FROM raw_constructors o JOIN raw_constructors n ON o.constructorId = n.constructorId
          WHERE o.file_date = p.earlier AND n.file_date = p.later AND NOT (o.constructorRef IS NOT DISTINCT FROM n.constructorRef AND o.name IS NOT DISTINCT FROM n.name AND o.nationality IS NOT DISTINCT FROM n.nationality AND o.url IS NOT DISTINCT FROM n.url)) AS changed
FROM pairs p
UNION ALL
SELECT 'raw_drivers' AS table_name, p.later AS file_date,
       (SELECT count(*) FROM raw_drivers n WHERE n.file_date = p.later
          AND NOT EXISTS (SELECT 1 FROM raw_drivers o WHERE o.file_date = p.earlier AND o.driverId = n.driverId)) AS added,
       (SELECT count(*) FROM raw_drivers o WHERE o.file_date = p.earlier
          AND NOT EXISTS (SELECT 1 FROM raw_drivers n WHERE n.file_date = p.later AND o.driverId = n.driverId)) AS removed,
       (SELECT count(*) FROM raw_drivers o JOIN raw_drivers n ON o.driverId = n.driverId
          WHERE o.file_date = p.earlier AND n.file_date = p.later AND NOT (o.driverRef IS NOT DISTINCT FROM n.driverRef AND o.number IS NOT DISTINCT FROM n.number AND o.code IS NOT DISTINCT FROM n.code AND o.name.forename IS NOT DISTINCT FROM n.name.forename AND o.name.surname IS NOT DISTINCT FROM n.name.surname AND o.dob IS NOT DISTINCT FROM n.dob AND o.nationality IS NOT DISTINCT FROM n.nationality AND o.url IS NOT DISTINCT FROM n.url)) AS changed
FROM pairs p
