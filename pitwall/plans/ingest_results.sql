-- uses: results_state
SELECT result_id, driver_id, constructor_id, number, grid, position, position_text, position_order, points,
       laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed, 'feed' AS data_source,
       file_date, CAST(NULL AS TIMESTAMP) AS ingestion_date, race_id
FROM results_t
