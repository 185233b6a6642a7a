WITH flagged AS (
    SELECT associatedCMEID, uploaded_at, analysis_id, speed::DOUBLE AS flagged_speed,
        (time21_5, latitude::DOUBLE, longitude::DOUBLE, halfAngle::DOUBLE, speed::DOUBLE) AS state
    FROM archive WHERE isMostAccurate AND associatedCMEID <> ''),
daily AS (
    SELECT *, uploaded_at::DATE AS upload_day FROM flagged
    QUALIFY row_number() OVER (
        PARTITION BY associatedCMEID, upload_day ORDER BY uploaded_at DESC, analysis_id DESC) = 1),
latest AS (
    SELECT * FROM daily
    QUALIFY row_number() OVER (PARTITION BY associatedCMEID ORDER BY upload_day DESC) = 1),
loaded AS (
    SELECT *, (datetime_event, latitude, longitude, halfAngle, speed) AS held
    FROM stored WHERE associatedCMEID <> '' AND run_day IS NOT NULL)
SELECT id, process_date, loaded.associatedCMEID, speed,
    daily.flagged_speed AS speed_on_load, latest.flagged_speed AS speed_now,
    CASE WHEN held IS NOT DISTINCT FROM latest.state THEN 'current'
        WHEN held IS NOT DISTINCT FROM daily.state THEN 'corrected_since'
        WHEN daily.state IS NULL THEN 'unknown' ELSE 'stale_on_load' END AS verdict
FROM loaded
ASOF LEFT JOIN daily ON loaded.associatedCMEID = daily.associatedCMEID AND run_day >= daily.upload_day
LEFT JOIN latest ON loaded.associatedCMEID = latest.associatedCMEID
