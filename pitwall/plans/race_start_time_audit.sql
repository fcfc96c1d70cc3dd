SELECT raceId AS race_id, file_date, time FROM raw_races
WHERE time IS NOT NULL AND time <> '\N'
  AND NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
