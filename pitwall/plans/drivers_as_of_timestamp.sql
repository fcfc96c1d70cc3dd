-- uses: drivers_by_drop
SELECT driver_id, driver_ref, number, code, name, dob, nationality FROM drivers_by_drop
WHERE file_date = (SELECT max(file_date) FROM drop_versions WHERE ts <= TIMESTAMP '2021-04-01 00:00:00')
