-- uses: last_drop
circuits_t AS (
  SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
         lat AS latitude, lng AS longitude, alt AS altitude, file_date
  FROM raw_circuits WHERE file_date = (SELECT d FROM last_drop) AND circuitId IS NOT NULL),
races_t AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
         CASE WHEN date IS NOT NULL
                   AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END AS race_timestamp,
         file_date
  FROM raw_races WHERE file_date = (SELECT d FROM last_drop) AND raceId IS NOT NULL),
constructors_t AS (
  SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, file_date
  FROM raw_constructors WHERE file_date = (SELECT d FROM last_drop) AND constructorId IS NOT NULL),
drivers_t AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality, file_date
  FROM raw_drivers WHERE file_date = (SELECT d FROM last_drop) AND driverId IS NOT NULL)
