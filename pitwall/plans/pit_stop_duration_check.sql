-- uses: pit_stops_state
SELECT race_id, driver_id, stop, duration, milliseconds, duration_ms,
       duration_ms = milliseconds AS agrees
FROM (SELECT *,
        CASE WHEN regexp_full_match(duration, '[0-9]+\.[0-9]{3}')
               THEN CAST(split_part(duration, '.', 1) AS BIGINT) * 1000 + CAST(split_part(duration, '.', 2) AS BIGINT)
             WHEN regexp_full_match(duration, '[0-9]+:[0-9]{2}\.[0-9]{3}')
               THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 60000
                    + CAST(split_part(split_part(duration, ':', 2), '.', 1) AS BIGINT) * 1000
                    + CAST(split_part(duration, '.', 2) AS BIGINT)
        END AS duration_ms
      FROM pit_stops_t)
