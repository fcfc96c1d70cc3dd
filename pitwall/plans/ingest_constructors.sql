-- uses: dims_latest
SELECT constructor_id, constructor_ref, name, nationality, CAST(NULL AS TIMESTAMP) AS ingestion_date,
       'feed' AS data_source, file_date
FROM constructors_t
