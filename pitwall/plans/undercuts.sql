-- uses: lap_times_state, pit_stops_state
WITH stops AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops_t WHERE lap IS NOT NULL),
attacks AS (
  SELECT s.race_id, s.driver_id, s.lap AS stop_lap, r.driver_id AS rival_id,
         (SELECT min(t.lap) FROM stops t WHERE t.race_id = s.race_id AND t.driver_id = r.driver_id AND t.lap >= s.lap) AS rival_stop_lap,
         (SELECT min(t.lap) FROM stops t WHERE t.race_id = s.race_id AND t.driver_id = s.driver_id AND t.lap > s.lap) AS next_stop
  FROM stops s JOIN lap_times_t p ON p.race_id = s.race_id AND p.driver_id = s.driver_id AND p.lap = s.lap - 1
  JOIN lap_times_t r ON r.race_id = s.race_id AND r.lap = s.lap - 1 AND r.position = p.position - 1)
SELECT a.race_id, a.driver_id, a.stop_lap, a.rival_id, a.rival_stop_lap, x.position < y.position AS gained
FROM attacks a
LEFT JOIN lap_times_t x ON x.race_id = a.race_id AND x.driver_id = a.driver_id AND x.lap = a.rival_stop_lap + 1
LEFT JOIN lap_times_t y ON y.race_id = a.race_id AND y.driver_id = a.rival_id AND y.lap = a.rival_stop_lap + 1
WHERE a.rival_stop_lap > a.stop_lap AND (a.next_stop IS NULL OR a.next_stop > a.rival_stop_lap)
