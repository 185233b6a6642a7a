SELECT associatedCMEID, count(*) AS analyses, count(*) FILTER (isMostAccurate) AS flagged,
    if(flagged = 0, 'none_flagged', 'many_flagged') AS problem,
    count(DISTINCT time21_5) FILTER (isMostAccurate) AS flagged_times,
    min(speed) FILTER (isMostAccurate AND isfinite(speed)) AS min_speed,
    max(speed) FILTER (isMostAccurate AND isfinite(speed)) AS max_speed
FROM analyses
WHERE associatedCMEID <> ''
GROUP BY associatedCMEID
HAVING flagged <> 1
