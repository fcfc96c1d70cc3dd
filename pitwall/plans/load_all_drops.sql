WITH drops AS (SELECT DISTINCT file_date FROM (
    SELECT file_date FROM raw_circuits UNION ALL SELECT file_date FROM raw_races
    UNION ALL SELECT file_date FROM raw_constructors UNION ALL SELECT file_date FROM raw_drivers))
SELECT p.file_date, 'circuits' AS table_name, (SELECT count(*) FROM raw_circuits WHERE file_date = p.file_date AND circuitId IS NOT NULL) AS rows_in_table FROM drops p
UNION ALL
SELECT p.file_date, 'races' AS table_name, (SELECT count(*) FROM raw_races WHERE file_date = p.file_date AND raceId IS NOT NULL) AS rows_in_table FROM drops p
UNION ALL
SELECT p.file_date, 'constructors' AS table_name, (SELECT count(*) FROM raw_constructors WHERE file_date = p.file_date AND constructorId IS NOT NULL) AS rows_in_table FROM drops p
UNION ALL
SELECT p.file_date, 'drivers' AS table_name, (SELECT count(*) FROM raw_drivers WHERE file_date = p.file_date AND driverId IS NOT NULL) AS rows_in_table FROM drops p
UNION ALL
SELECT p.file_date, 'results' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId FROM raw_results WHERE file_date <= p.file_date AND raceId IS NOT NULL AND driverId IS NOT NULL)) AS rows_in_table FROM drops p
UNION ALL
SELECT p.file_date, 'pit_stops' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, stop FROM raw_pit_stops WHERE file_date <= p.file_date AND raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)) AS rows_in_table FROM drops p
UNION ALL
SELECT p.file_date, 'lap_times' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM raw_lap_times WHERE file_date <= p.file_date AND raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)) AS rows_in_table FROM drops p
UNION ALL
SELECT p.file_date, 'qualifying' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId FROM raw_qualifying WHERE file_date <= p.file_date AND raceId IS NOT NULL AND driverId IS NOT NULL)) AS rows_in_table FROM drops p
