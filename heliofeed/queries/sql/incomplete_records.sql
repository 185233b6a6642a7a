SELECT analysis_id, time21_5, associatedCMEID, missing_fields,
    list_has_all(['catalog', 'note', 'link', 'associatedCMEID'], split(missing_fields, ','))
        AS only_optional
FROM analyses
WHERE NOT is_complete
