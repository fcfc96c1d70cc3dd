-- uses: results_state, dims_latest
SELECT ra.race_year, count(*) AS entries, count(r.position) AS classified,
       1 - count(r.position) / count(*) AS unclassified_share
FROM results_t r JOIN races_t ra ON ra.race_id = r.race_id
GROUP BY ra.race_year
