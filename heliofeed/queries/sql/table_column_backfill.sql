SELECT stored_ejections.*, fit_method
FROM stored_ejections LEFT JOIN (
    SELECT associatedCMEID, time21_5 AS datetime_event, element ->> 'fitMethod' AS fit_method
    FROM records JOIN pages USING (response_id)
    WHERE reason IS NULL AND associatedCMEID <> '' AND json_type(element, 'fitMethod') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY associatedCMEID, time21_5 ORDER BY (fetched_at, response_id, position) DESC) = 1
) USING (associatedCMEID, datetime_event)
