WITH before AS (SELECT id, speed, process_date FROM stored_ejections),
loaded AS (
    SELECT stored_id + row_number() OVER (ORDER BY process_date) AS id, speed, process_date
    FROM weekly_batches, highest WHERE process_date IN ('2024-01-14', '2026-06-21')
),
stages AS (
    SELECT 'reloaded' AS stage, * FROM before WHERE process_date IS DISTINCT FROM '2024-01-14'
    UNION ALL SELECT 'reloaded', * FROM loaded WHERE process_date = '2024-01-14'
    UNION ALL SELECT 'rolled_back', * FROM before
    UNION ALL SELECT 'continued', * FROM before WHERE process_date IS DISTINCT FROM '2026-06-21'
    UNION ALL SELECT 'continued', * FROM loaded WHERE process_date = '2026-06-21'
)
SELECT stage, process_date, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
    max(speed) FILTER (NOT isnan(speed)) AS top_speed
FROM stages GROUP BY stage, process_date
