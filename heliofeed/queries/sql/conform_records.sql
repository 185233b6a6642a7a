SELECT analysis_id, * EXCLUDE (analysis_id, uploaded_at, event_day, is_loadable),
    '2024-01-14' AS process_date
FROM shaped
