WITH batches AS (
    SELECT shaped.* EXCLUDE (analysis_id, uploaded_at, event_day, is_loadable),
        (uploaded_at::DATE + days::INT)::VARCHAR AS process_date
    FROM shaped, range(8) AS later(days)
    WHERE is_loadable AND isodow(uploaded_at::DATE + days::INT) = 7
    QUALIFY row_number() OVER (PARTITION BY process_date, datetime_event ORDER BY (speed, halfAngle,
        type_event, catalog_event, note, link, isMostAccurate, associatedCMEID, latitude, longitude)
        DESC) = 1)
SELECT row_number() OVER (ORDER BY process_date, datetime_event) AS id, * FROM batches
