-- uses: lap_times_state
WITH timed AS (
  SELECT l.race_id, l.driver_id, l.lap, l.position,
         (SELECT CASE WHEN l.lap >= 1 AND count(b.milliseconds) = l.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END
          FROM lap_times_t b WHERE b.race_id = l.race_id AND b.driver_id = l.driver_id AND b.lap BETWEEN 1 AND l.lap) AS elapsed_ms
  FROM lap_times_t l)
SELECT *, elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms FROM timed
