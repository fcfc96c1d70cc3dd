-- uses: dims_latest
SELECT driver_id, driver_ref, number, code, name, dob, nationality, CAST(NULL AS TIMESTAMP) AS ingestion_date,
       'feed' AS data_source, file_date
FROM drivers_t
