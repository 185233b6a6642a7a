WITH texts AS (
    UNPIVOT (SELECT datetime_event, type_event, catalog_event, note, link, associatedCMEID FROM shaped)
    ON COLUMNS(*) INTO NAME column_name VALUE text),
text_columns AS (
    SELECT unnest(['datetime_event', 'type_event', 'catalog_event', 'note', 'link', 'associatedCMEID'])
        AS column_name),
nulls AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (SELECT datetime_event, type_event, isMostAccurate, latitude, longitude, halfAngle, speed
        FROM shaped))
SELECT 'not_null' AS rule, column_name, violations
FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME column_name VALUE violations)
UNION ALL
SELECT 'max_chars', column_name, count(*) FILTER (length(text) > 256)
FROM text_columns LEFT JOIN texts USING (column_name) GROUP BY column_name
UNION ALL
SELECT 'max_bytes', column_name, count(*) FILTER (strlen(text) > 256)
FROM text_columns LEFT JOIN texts USING (column_name) GROUP BY column_name
UNION ALL
SELECT 'primary_key', 'id', count(*) - count(DISTINCT analysis_id) FROM shaped
