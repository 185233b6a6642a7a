WITH held AS (
    SELECT * FROM stored SEMI JOIN sundays USING (process_date)
    QUALIFY row_number() OVER (PARTITION BY process_date, datetime_event ORDER BY id DESC) = 1)
SELECT process_date, datetime_event,
    CASE WHEN held.id IS NULL THEN 'missing' WHEN source.speed IS NULL THEN 'extra' ELSE 'changed'
        END AS finding,
    source.speed AS source_speed, source.halfAngle AS source_half_angle,
    held.speed AS stored_speed, held.halfAngle AS stored_half_angle
FROM weekly_batches AS source FULL JOIN held USING (process_date, datetime_event)
WHERE source.speed IS DISTINCT FROM held.speed OR source.halfAngle <> held.halfAngle
