WITH drops AS (SELECT DISTINCT file_date AS d FROM (
    SELECT file_date FROM raw_circuits UNION ALL SELECT file_date FROM raw_races
    UNION ALL SELECT file_date FROM raw_constructors UNION ALL SELECT file_date FROM raw_drivers)),
res AS (
  SELECT * FROM (
    SELECT p.d, r.*, row_number() OVER (PARTITION BY p.d, r.raceId, r.driverId ORDER BY r.file_date DESC, r.resultId) AS rn
    FROM drops p JOIN raw_results r ON r.file_date <= p.d
    WHERE r.raceId IS NOT NULL AND r.driverId IS NOT NULL)
  WHERE rn = 1),
joined AS (
  SELECT r.d, r.raceId AS race_id, ra.year AS race_year, dr.name.forename || ' ' || dr.name.surname AS driver_name,
         dr.nationality AS driver_nationality, r.points, r.position
  FROM res r
  JOIN raw_races ra ON ra.file_date = r.d AND ra.raceId = r.raceId
  JOIN raw_circuits c ON c.file_date = r.d AND c.circuitId = ra.circuitId
  JOIN raw_drivers dr ON dr.file_date = r.d AND dr.driverId = r.driverId
  JOIN raw_constructors t ON t.file_date = r.d AND t.constructorId = r.constructorId),
rr AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY d, race_id, driver_name) AS n FROM joined)
  WHERE driver_name IS NOT NULL AND n = 1)
SELECT d AS file_date, race_year, driver_name, driver_nationality, total_points, wins,
       CAST(rank() OVER (PARTITION BY d, race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM (SELECT d, race_year, driver_name, driver_nationality, sum(CAST(points AS DOUBLE)) AS total_points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM rr GROUP BY ALL)
