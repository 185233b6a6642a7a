WITH uncovered AS (
    SELECT day::DATE AS day, day::DATE - (row_number() OVER (ORDER BY day))::INT AS stretch
    FROM generate_series(DATE '2023-07-09', DATE '2026-07-05', INTERVAL 1 DAY) AS series(day)
    WHERE NOT EXISTS (FROM stored WHERE run_day BETWEEN day::DATE AND day::DATE + 7)),
gaps AS (
    SELECT min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
    FROM uncovered GROUP BY stretch)
SELECT *, (SELECT count(*) FROM analyses WHERE is_wanted AND event_day BETWEEN gap_start AND gap_end)
    AS waiting_analyses
FROM gaps
