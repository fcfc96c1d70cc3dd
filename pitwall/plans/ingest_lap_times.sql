-- uses: lap_times_state
SELECT *, CAST(NULL AS TIMESTAMP) AS ingestion_date FROM lap_times_t
