-- uses: last_drop
SELECT 'circuits' AS table_name,
       (SELECT count(*) FROM raw_circuits WHERE file_date = (SELECT d FROM last_drop)) AS rows_read,
       (SELECT count(*) FROM raw_circuits WHERE file_date = (SELECT d FROM last_drop) AND (circuitId IS NULL)) AS rows_quarantined,
       (SELECT count(*) FROM raw_circuits WHERE file_date = (SELECT d FROM last_drop) AND circuitId IS NOT NULL) AS rows_in_table
UNION ALL
SELECT 'races' AS table_name,
       (SELECT count(*) FROM raw_races WHERE file_date = (SELECT d FROM last_drop)) AS rows_read,
       (SELECT count(*) FROM raw_races WHERE file_date = (SELECT d FROM last_drop) AND (raceId IS NULL)) AS rows_quarantined,
       (SELECT count(*) FROM raw_races WHERE file_date = (SELECT d FROM last_drop) AND raceId IS NOT NULL) AS rows_in_table
UNION ALL
SELECT 'constructors' AS table_name,
       (SELECT count(*) FROM raw_constructors WHERE file_date = (SELECT d FROM last_drop)) AS rows_read,
       (SELECT count(*) FROM raw_constructors WHERE file_date = (SELECT d FROM last_drop) AND (constructorId IS NULL)) AS rows_quarantined,
       (SELECT count(*) FROM raw_constructors WHERE file_date = (SELECT d FROM last_drop) AND constructorId IS NOT NULL) AS rows_in_table
UNION ALL
SELECT 'drivers' AS table_name,
       (SELECT count(*) FROM raw_drivers WHERE file_date = (SELECT d FROM last_drop)) AS rows_read,
       (SELECT count(*) FROM raw_drivers WHERE file_date = (SELECT d FROM last_drop) AND (driverId IS NULL)) AS rows_quarantined,
       (SELECT count(*) FROM raw_drivers WHERE file_date = (SELECT d FROM last_drop) AND driverId IS NOT NULL) AS rows_in_table
UNION ALL
SELECT 'results' AS table_name,
       (SELECT count(*) FROM raw_results WHERE file_date = (SELECT d FROM last_drop)) AS rows_read,
       (SELECT count(*) FROM raw_results WHERE file_date = (SELECT d FROM last_drop) AND (raceId IS NULL OR driverId IS NULL)) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId FROM raw_results WHERE file_date <= (SELECT d FROM last_drop) AND raceId IS NOT NULL AND driverId IS NOT NULL)) AS rows_in_table
UNION ALL
SELECT 'pit_stops' AS table_name,
       (SELECT count(*) FROM raw_pit_stops WHERE file_date = (SELECT d FROM last_drop)) AS rows_read,
       (SELECT count(*) FROM raw_pit_stops WHERE file_date = (SELECT d FROM last_drop) AND (raceId IS NULL OR driverId IS NULL OR stop IS NULL)) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, stop FROM raw_pit_stops WHERE file_date <= (SELECT d FROM last_drop) AND raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)) AS rows_in_table
UNION ALL
SELECT 'lap_times' AS table_name,
       (SELECT count(*) FROM raw_lap_times WHERE file_date = (SELECT d FROM last_drop)) AS rows_read,
       (SELECT count(*) FROM raw_lap_times WHERE file_date = (SELECT d FROM last_drop) AND (raceId IS NULL OR driverId IS NULL OR lap IS NULL)) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM raw_lap_times WHERE file_date <= (SELECT d FROM last_drop) AND raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)) AS rows_in_table
UNION ALL
SELECT 'qualifying' AS table_name,
       (SELECT count(*) FROM raw_qualifying WHERE file_date = (SELECT d FROM last_drop)) AS rows_read,
       (SELECT count(*) FROM raw_qualifying WHERE file_date = (SELECT d FROM last_drop) AND (raceId IS NULL OR driverId IS NULL)) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId FROM raw_qualifying WHERE file_date <= (SELECT d FROM last_drop) AND raceId IS NOT NULL AND driverId IS NOT NULL)) AS rows_in_table
