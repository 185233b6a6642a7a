WITH checks AS (
    SELECT *, CASE field_name WHEN 'latitude' THEN latitude WHEN 'longitude' THEN longitude
        WHEN 'halfAngle' THEN halfAngle WHEN 'speed' THEN speed END::FLOAT AS observed
    FROM stored_ejections, alert_rules
    WHERE regexp_full_match(limit_text, ' *[+-]?\d+(\.\d+)? *'))
SELECT process_date, rule_name, count(*) AS n, subject,
    format('{} of {} exceeded for {} record(s)', coalesce(label, rule_name), limit_text, n) AS body
FROM checks
WHERE observed > try_cast(limit_text AS FLOAT) AND NOT isnan(observed)
GROUP BY process_date, rule_name, subject, label, limit_text
