SELECT run_id, run_day - 7 AS start_date, run_day AS end_date, analysis_id,
    time21_5, type, catalog, note, link, isMostAccurate, associatedCMEID,
    latitude, longitude, halfAngle, speed
FROM analyses JOIN runs ON event_day BETWEEN run_day - 7 AND run_day
WHERE is_wanted AND uploaded_at <= triggered_at
