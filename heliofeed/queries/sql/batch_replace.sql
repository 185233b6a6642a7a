WITH reloaded AS (
    SELECT DISTINCT run_day, process_date FROM runs
    WHERE requested_date IS NOT NULL AND run_day IS NOT NULL),
final AS (
    SELECT process_date, speed FROM stored ANTI JOIN reloaded USING (process_date)
    UNION ALL
    SELECT process_date, speed FROM best JOIN reloaded ON event_day BETWEEN run_day - 7 AND run_day)
SELECT label AS process_date,
    EXISTS (FROM reloaded WHERE process_date = label) AS replaced,
    (SELECT count(*) FROM stored WHERE process_date IS NOT DISTINCT FROM label) AS rows_before,
    (SELECT count(*) FROM final WHERE process_date IS NOT DISTINCT FROM label) AS rows_after,
    (SELECT max(speed) FROM final
        WHERE process_date IS NOT DISTINCT FROM label AND NOT isnan(speed)) AS top_speed
FROM (SELECT process_date AS label FROM stored UNION SELECT process_date FROM reloaded)
