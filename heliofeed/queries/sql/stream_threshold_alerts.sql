SELECT associatedCMEID, rule, min(uploaded_at) AS first_at,
    first(analysis_id ORDER BY uploaded_at, analysis_id) AS first_analysis_id, max(observed) AS peak
FROM (UNPIVOT analyses ON speed, halfAngle INTO NAME rule VALUE observed) JOIN limits USING (rule)
WHERE isMostAccurate AND associatedCMEID <> '' AND observed > threshold::FLOAT AND NOT isnan(observed)
GROUP BY associatedCMEID, rule
