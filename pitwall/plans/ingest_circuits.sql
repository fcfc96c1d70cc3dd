-- uses: dims_latest
SELECT circuit_id, circuit_ref, name, location, country, latitude, longitude, altitude,
       'feed' AS data_source, file_date, CAST(NULL AS TIMESTAMP) AS ingestion_date
FROM circuits_t
