SELECT raceId AS race_id, name,
       CASE WHEN date IS NOT NULL AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN date END AS race_date,
       circuitId AS circuit_id
FROM raw_races WHERE file_date = '2021-04-18' AND raceId IS NOT NULL
