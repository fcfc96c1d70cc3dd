-- uses: qualifying_state
SELECT *, CAST(NULL AS TIMESTAMP) AS ingestion_date FROM qualifying_t
