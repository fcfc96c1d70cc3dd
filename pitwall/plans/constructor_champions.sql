-- uses: constructor_standings_state
SELECT race_year, team, total_points, wins FROM constructor_standings_t WHERE rank = 1
