SELECT 'raw_circuits' AS table_name, a.file_date, a.rows, a.null_key_rows, a.rows - coalesce(d.n, 0) AS repeated_rows,
       coalesce(k.n, 0) AS conflicting_keys, a.orphan_rows
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE circuitId IS NULL) AS null_key_rows,
             count(*) FILTER (WHERE FALSE) AS orphan_rows
      FROM raw_circuits t GROUP BY file_date) a
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM raw_circuits) GROUP BY file_date) d ON d.file_date = a.file_date
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT file_date, circuitId FROM (SELECT DISTINCT * FROM raw_circuits)
                                                WHERE circuitId IS NOT NULL GROUP BY file_date, circuitId HAVING count(*) >= 2)
           GROUP BY file_date) k ON k.file_date = a.file_date
UNION ALL
SELECT 'raw_races' AS table_name, a.file_date, a.rows, a.null_key_rows, a.rows - coalesce(d.n, 0) AS repeated_rows,
       coalesce(k.n, 0) AS conflicting_keys, a.orphan_rows
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL) AS null_key_rows,
             count(*) FILTER (WHERE (circuitId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_circuits x WHERE x.file_date = t.file_date AND x.circuitId = t.circuitId))) AS orphan_rows
      FROM raw_races t GROUP BY file_date) a
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM raw_races) GROUP BY file_date) d ON d.file_date = a.file_date
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT file_date, raceId FROM (SELECT DISTINCT * FROM raw_races)
                                                WHERE raceId IS NOT NULL GROUP BY file_date, raceId HAVING count(*) >= 2)
           GROUP BY file_date) k ON k.file_date = a.file_date
UNION ALL
SELECT 'raw_constructors' AS table_name, a.file_date, a.rows, a.null_key_rows, a.rows - coalesce(d.n, 0) AS repeated_rows,
       coalesce(k.n, 0) AS conflicting_keys, a.orphan_rows
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE constructorId IS NULL) AS null_key_rows,
             count(*) FILTER (WHERE FALSE) AS orphan_rows
      FROM raw_constructors t GROUP BY file_date) a
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM raw_constructors) GROUP BY file_date) d ON d.file_date = a.file_date
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT file_date, constructorId FROM (SELECT DISTINCT * FROM raw_constructors)
                                                WHERE constructorId IS NOT NULL GROUP BY file_date, constructorId HAVING count(*) >= 2)
           GROUP BY file_date) k ON k.file_date = a.file_date
UNION ALL
SELECT 'raw_drivers' AS table_name, a.file_date, a.rows, a.null_key_rows, a.rows - coalesce(d.n, 0) AS repeated_rows,
       coalesce(k.n, 0) AS conflicting_keys, a.orphan_rows
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE driverId IS NULL) AS null_key_rows,
             count(*) FILTER (WHERE FALSE) AS orphan_rows
      FROM raw_drivers t GROUP BY file_date) a
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM raw_drivers) GROUP BY file_date) d ON d.file_date = a.file_date
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT file_date, driverId FROM (SELECT DISTINCT * FROM raw_drivers)
                                                WHERE driverId IS NOT NULL GROUP BY file_date, driverId HAVING count(*) >= 2)
           GROUP BY file_date) k ON k.file_date = a.file_date
UNION ALL
SELECT 'raw_results' AS table_name, a.file_date, a.rows, a.null_key_rows, a.rows - coalesce(d.n, 0) AS repeated_rows,
       coalesce(k.n, 0) AS conflicting_keys, a.orphan_rows
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL) AS null_key_rows,
             count(*) FILTER (WHERE (raceId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_races x WHERE x.file_date = t.file_date AND x.raceId = t.raceId)) OR (driverId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_drivers x WHERE x.file_date = t.file_date AND x.driverId = t.driverId)) OR (constructorId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_constructors x WHERE x.file_date = t.file_date AND x.constructorId = t.constructorId))) AS orphan_rows
      FROM raw_results t GROUP BY file_date) a
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM raw_results) GROUP BY file_date) d ON d.file_date = a.file_date
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT file_date, raceId, driverId FROM (SELECT DISTINCT * FROM raw_results)
                                                WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY file_date, raceId, driverId HAVING count(*) >= 2)
           GROUP BY file_date) k ON k.file_date = a.file_date
UNION ALL
SELECT 'raw_pit_stops' AS table_name, a.file_date, a.rows, a.null_key_rows, a.rows - coalesce(d.n, 0) AS repeated_rows,
       coalesce(k.n, 0) AS conflicting_keys, a.orphan_rows
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR stop IS NULL) AS null_key_rows,
             count(*) FILTER (WHERE (raceId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_races x WHERE x.file_date = t.file_date AND x.raceId = t.raceId)) OR (driverId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_drivers x WHERE x.file_date = t.file_date AND x.driverId = t.driverId))) AS orphan_rows
      FROM raw_pit_stops t GROUP BY file_date) a
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM raw_pit_stops) GROUP BY file_date) d ON d.file_date = a.file_date
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT file_date, raceId, driverId, stop FROM (SELECT DISTINCT * FROM raw_pit_stops)
                                                WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL GROUP BY file_date, raceId, driverId, stop HAVING count(*) >= 2)
           GROUP BY file_date) k ON k.file_date = a.file_date
UNION ALL
SELECT 'raw_lap_times' AS table_name, a.file_date, a.rows, a.null_key_rows, a.rows - coalesce(d.n, 0) AS repeated_rows,
       coalesce(k.n, 0) AS conflicting_keys, a.orphan_rows
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL) AS null_key_rows,
             count(*) FILTER (WHERE (raceId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_races x WHERE x.file_date = t.file_date AND x.raceId = t.raceId)) OR (driverId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_drivers x WHERE x.file_date = t.file_date AND x.driverId = t.driverId))) AS orphan_rows
      FROM raw_lap_times t GROUP BY file_date) a
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM raw_lap_times) GROUP BY file_date) d ON d.file_date = a.file_date
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT file_date, raceId, driverId, lap FROM (SELECT DISTINCT * FROM raw_lap_times)
                                                WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL GROUP BY file_date, raceId, driverId, lap HAVING count(*) >= 2)
           GROUP BY file_date) k ON k.file_date = a.file_date
UNION ALL
SELECT 'raw_qualifying' AS table_name, a.file_date, a.rows, a.null_key_rows, a.rows - coalesce(d.n, 0) AS repeated_rows,
       coalesce(k.n, 0) AS conflicting_keys, a.orphan_rows
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL) AS null_key_rows,
             count(*) FILTER (WHERE (raceId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_races x WHERE x.file_date = t.file_date AND x.raceId = t.raceId)) OR (driverId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_drivers x WHERE x.file_date = t.file_date AND x.driverId = t.driverId)) OR (constructorId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_constructors x WHERE x.file_date = t.file_date AND x.constructorId = t.constructorId))) AS orphan_rows
      FROM raw_qualifying t GROUP BY file_date) a
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM raw_qualifying) GROUP BY file_date) d ON d.file_date = a.file_date
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT file_date, raceId, driverId FROM (SELECT DISTINCT * FROM raw_qualifying)
                                                WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY file_date, raceId, driverId HAVING count(*) >= 2)
           GROUP BY file_date) k ON k.file_date = a.file_date
