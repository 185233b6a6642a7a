SELECT event_time, count(*) AS analyses, count(DISTINCT nullif(associatedCMEID, '')) AS ejections,
    count(DISTINCT time21_5) AS spellings, min(speed) AS min_speed, max(speed) AS max_speed
FROM analyses
WHERE is_wanted AND is_valid AND is_complete
GROUP BY event_time
HAVING ejections > 1 OR spellings > 1
