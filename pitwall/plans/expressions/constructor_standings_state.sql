-- uses: race_results_state
constructor_standings_t AS (
  SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
  FROM (SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS total_points,
               count(*) FILTER (WHERE position = 1) AS wins
        FROM race_results_t GROUP BY ALL))
