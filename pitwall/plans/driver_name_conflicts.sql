-- uses: dims_latest
SELECT name, count(DISTINCT driver_id) AS driver_count, list_sort(list(DISTINCT driver_id)) AS driver_ids
FROM drivers_t WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT driver_id) >= 2
