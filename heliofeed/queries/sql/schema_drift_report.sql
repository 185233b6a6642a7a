WITH objects AS (
    SELECT month, element, count(*) OVER (PARTITION BY month) AS in_month
    FROM elements WHERE json_type(element) = 'OBJECT')
SELECT month, key_name,
    key_name IN ('time21_5', 'type', 'catalog', 'note', 'link', 'isMostAccurate', 'associatedCMEID',
        'latitude', 'longitude', 'halfAngle', 'speed') AS is_known,
    count(*) AS present,
    count(*) FILTER (json_type(element, '/' || key_name) = 'NULL') AS null_values,
    any_value(in_month) - count(*) AS absent
FROM (SELECT *, unnest(list_distinct(json_keys(element))) AS key_name FROM objects)
GROUP BY month, key_name
