-- uses: pit_stops_state
SELECT *, CAST(NULL AS TIMESTAMP) AS ingestion_date FROM pit_stops_t
