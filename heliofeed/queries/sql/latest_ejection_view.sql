SELECT *, count(*) OVER ejection AS stored_rows, count(DISTINCT process_date) OVER ejection AS batches
FROM stored_ejections
WHERE associatedCMEID <> ''
WINDOW ejection AS (PARTITION BY associatedCMEID)
QUALIFY id = max(id) OVER ejection
