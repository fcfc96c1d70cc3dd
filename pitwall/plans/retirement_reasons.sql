-- uses: dims_latest
WITH ended AS (
  SELECT raceId, statusId, position
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC, resultId) AS rn
        FROM raw_results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
  WHERE rn = 1),
reasons AS (
  SELECT ra.race_year, e.statusId AS status_id, count(*) AS entries
  FROM ended e JOIN races_t ra ON ra.race_id = e.raceId WHERE e.position IS NULL GROUP BY ALL)
SELECT g.race_year, g.status_id, s.status AS reason, g.entries, g.entries / sum(g.entries) OVER (PARTITION BY g.race_year) AS share
FROM reasons g LEFT JOIN (SELECT DISTINCT statusId, status FROM raw_status WHERE file_date = (SELECT max(file_date) FROM raw_status)) s
  ON CAST(s.statusId AS VARCHAR) = g.status_id
