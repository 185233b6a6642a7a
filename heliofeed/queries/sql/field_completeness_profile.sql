WITH cells AS (
    SELECT catalog, missing_fields,
        unnest(['time21_5', 'type', 'catalog', 'note', 'link', 'isMostAccurate', 'associatedCMEID',
            'latitude', 'longitude', 'halfAngle', 'speed']) AS field_name,
        unnest([time21_5, type, catalog, note, link, NULL, associatedCMEID]) AS text,
        unnest([NULL, NULL, NULL, NULL, NULL, isMostAccurate::INT, NULL,
            latitude, longitude, halfAngle, speed]) AS number
    FROM archive)
SELECT catalog, field_name, count(*) AS row_count,
    count(*) FILTER (text IS NULL AND number IS NULL) AS null_count,
    count(*) FILTER (isnan(number)) AS nan_count,
    count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count,
    count(*) FILTER (missing_fields = field_name) AS sole_cause,
    max(length(text))::INT AS max_chars
FROM cells
GROUP BY catalog, field_name
