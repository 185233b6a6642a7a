SELECT scope, analysis_id, uploaded_at, time21_5, type, catalog, note, link, isMostAccurate,
    associatedCMEID, latitude, longitude, halfAngle, speed, event_day
FROM analyses, (VALUES ('week'), ('all')) AS scopes(scope)
WHERE scope = 'all' OR event_day BETWEEN DATE '2024-01-07' AND DATE '2024-01-14'
