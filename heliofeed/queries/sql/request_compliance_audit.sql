WITH tested AS (
    SELECT run_id, process_date, position, event_time::DATE BETWEEN run_day - 7 AND run_day AS timely,
        isMostAccurate AS flagged, speed >= 500 AND NOT isnan(speed) AS fast,
        halfAngle >= 30 AND NOT isnan(halfAngle) AS wide
    FROM runs LEFT JOIN (SELECT * FROM records WHERE reason IS NULL) USING (run_id)
    WHERE run_day IS NOT NULL)
SELECT run_id, process_date, count(position) AS delivered,
    count(*) FILTER (timely) AS in_window, count(*) FILTER (flagged) AS most_accurate,
    count(*) FILTER (fast) AS fast_enough, count(*) FILTER (wide) AS wide_enough,
    count(position) AS in_catalog,
    count(*) FILTER (NOT (timely AND flagged AND fast AND wide)) AS unwanted
FROM tested
GROUP BY run_id, process_date
