WITH due AS (
    SELECT run_id, time21_5, max((speed, halfAngle)) AS best
    FROM archive JOIN runs ON event_day BETWEEN run_day - 7 AND run_day
    WHERE is_wanted AND is_valid AND is_complete AND uploaded_at <= triggered_at
    GROUP BY run_id, time21_5),
sent AS (
    SELECT run_id, time21_5, max((speed, halfAngle)) AS best
    FROM records
    WHERE reason IS NULL AND catalog || note || link || associatedCMEID IS NOT NULL
        AND NOT (isnan(latitude) OR isnan(longitude) OR isnan(halfAngle) OR isnan(speed))
    GROUP BY run_id, time21_5),
paired AS (
    SELECT run_id, due.best AS due_best, sent.best AS sent_best
    FROM due FULL JOIN sent USING (run_id, time21_5))
SELECT run_id, process_date, count(due_best) AS owed,
    count(*) FILTER (due_best = sent_best) AS matching,
    count(*) FILTER (due_best <> sent_best) AS differing,
    count(due_best) FILTER (sent_best IS NULL) AS undelivered,
    count(sent_best) FILTER (due_best IS NULL) AS unexpected
FROM runs LEFT JOIN paired USING (run_id)
WHERE run_day IS NOT NULL
GROUP BY run_id, process_date
