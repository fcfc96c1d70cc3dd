drivers_by_drop AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality, file_date
  FROM raw_drivers WHERE driverId IS NOT NULL),
drop_versions AS (
  SELECT file_date, CAST(row_number() OVER (ORDER BY file_date) - 1 AS INTEGER) AS version,
         CAST(file_date AS TIMESTAMP) AS ts
  FROM (SELECT DISTINCT file_date FROM (
    SELECT file_date FROM raw_circuits UNION ALL SELECT file_date FROM raw_races
    UNION ALL SELECT file_date FROM raw_constructors UNION ALL SELECT file_date FROM raw_drivers)))
