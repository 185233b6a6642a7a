WITH changes AS (
    SELECT associatedCMEID, {'datetime_event': time21_5, 'latitude': latitude::DOUBLE,
        'longitude': longitude::DOUBLE, 'halfAngle': halfAngle::DOUBLE, 'speed': speed::DOUBLE} AS change
    FROM analyses WHERE is_valid AND is_complete AND isMostAccurate AND associatedCMEID <> ''
    QUALIFY row_number() OVER (PARTITION BY associatedCMEID ORDER BY (uploaded_at, analysis_id) DESC) = 1),
starting AS (
    SELECT associatedCMEID, struct_pack(datetime_event, latitude, longitude, halfAngle, speed) AS held
    FROM ejections)
SELECT associatedCMEID, unnest(coalesce(change, held)),
    CASE WHEN held IS NULL THEN 'inserted' WHEN change <> held THEN 'updated' ELSE 'unchanged'
        END AS action
FROM starting FULL JOIN changes USING (associatedCMEID)
