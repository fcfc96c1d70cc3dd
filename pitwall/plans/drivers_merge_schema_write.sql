SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, name.forename || ' ' || name.surname AS name,
       dob, CAST(NULL AS VARCHAR) AS nationality, CAST(NULL AS TIMESTAMP) AS ingestion_date, 'feed' AS data_source,
       file_date, upper(name.forename || ' ' || name.surname) AS name_upper
FROM raw_drivers WHERE file_date = '2021-04-18' AND driverId IS NOT NULL
