-- uses: dims_latest
SELECT race_id, race_year, round, circuit_id, name, race_timestamp, 'feed' AS data_source, file_date,
       CAST(NULL AS TIMESTAMP) AS ingestion_date
FROM races_t
