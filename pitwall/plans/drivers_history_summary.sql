-- uses: drivers_by_drop
WITH pairs AS (
  SELECT v.version, v.ts, v.file_date AS cur, p.file_date AS prev
  FROM drop_versions v LEFT JOIN drop_versions p ON p.version = v.version - 1),
cur AS (SELECT p.version, d.* FROM pairs p JOIN drivers_by_drop d ON d.file_date = p.cur),
prv AS (SELECT p.version, d.* FROM pairs p JOIN drivers_by_drop d ON d.file_date = p.prev)
SELECT p.version, p.ts,
  (SELECT count(*) FROM cur c WHERE c.version = p.version
     AND NOT EXISTS (SELECT 1 FROM prv o WHERE o.version = p.version AND o.driver_id = c.driver_id)) AS rows_inserted,
  (SELECT count(*) FROM cur c JOIN prv o ON o.version = c.version AND o.driver_id = c.driver_id
     WHERE c.version = p.version
       AND NOT (c.driver_ref IS NOT DISTINCT FROM o.driver_ref AND c.number IS NOT DISTINCT FROM o.number
                AND c.code IS NOT DISTINCT FROM o.code AND c.name IS NOT DISTINCT FROM o.name
                AND c.dob IS NOT DISTINCT FROM o.dob AND c.nationality IS NOT DISTINCT FROM o.nationality)) AS rows_updated,
  (SELECT count(*) FROM prv o WHERE o.version = p.version
     AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.version = p.version AND o.driver_id = c.driver_id)) AS rows_deleted
FROM pairs p
