last_drop AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM raw_circuits UNION ALL SELECT file_date FROM raw_races
    UNION ALL SELECT file_date FROM raw_constructors UNION ALL SELECT file_date FROM raw_drivers))
