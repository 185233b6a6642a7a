WITH measured AS (
    SELECT *, unnest(['speed', 'halfAngle']) AS rule, unnest([speed, halfAngle]) AS observed
    FROM archive WHERE isMostAccurate AND associatedCMEID <> '')
SELECT associatedCMEID, rule, min(uploaded_at) AS first_at, max(observed) AS peak,
    CASE WHEN bool_or(is_wanted AND is_valid AND is_complete) THEN 'not_stored'
        WHEN bool_or(is_wanted AND is_valid) THEN 'incomplete'
        WHEN bool_or(is_wanted) THEN 'invalid' ELSE 'not_requested' END AS reason
FROM measured JOIN limits USING (rule) ANTI JOIN stored_breaches USING (associatedCMEID, rule)
WHERE observed > threshold::FLOAT AND NOT isnan(observed)
GROUP BY associatedCMEID, rule
