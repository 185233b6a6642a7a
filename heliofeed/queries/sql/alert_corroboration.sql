WITH measured AS (
    SELECT associatedCMEID, unnest(['speed', 'halfAngle']) AS rule,
        unnest([speed, halfAngle]) AS value
    FROM analyses WHERE associatedCMEID <> ''),
votes AS (
    SELECT associatedCMEID, rule, count(*) AS given,
        count(*) FILTER (value > threshold::FLOAT) AS above
    FROM measured JOIN limits USING (rule)
    WHERE NOT isnan(value)
    GROUP BY associatedCMEID, rule)
SELECT id, rule, process_date, associatedCMEID, observed,
    coalesce(given, 0) AS analyses, coalesce(above, 0) AS agreeing,
    CASE WHEN coalesce(given, 0) < 2 THEN 'unchecked'
        WHEN 2 * above > given THEN 'confirmed' ELSE 'disputed' END AS verdict
FROM stored_breaches LEFT JOIN votes USING (associatedCMEID, rule)
