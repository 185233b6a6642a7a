WITH openers AS (
    SELECT *, (time21_5, latitude, longitude, halfAngle, speed) AS state
    FROM analyses WHERE isMostAccurate AND associatedCMEID <> ''
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY associatedCMEID ORDER BY uploaded_at, analysis_id))
SELECT associatedCMEID, (row_number() OVER along)::INT AS version, analysis_id, time21_5,
    latitude, longitude, halfAngle, speed, uploaded_at AS valid_from,
    lead(uploaded_at) OVER along AS valid_to, valid_to IS NULL AS is_current
FROM openers
WINDOW along AS (PARTITION BY associatedCMEID ORDER BY uploaded_at, analysis_id)
