SELECT * RENAME (time21_5 AS datetime_event, type AS type_event, catalog AS catalog_event)
FROM ejection_analyses
