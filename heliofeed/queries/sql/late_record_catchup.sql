WITH lacking AS (
    SELECT best.* EXCLUDE (event_day), process_date
    FROM best
    JOIN (SELECT DISTINCT process_date, run_day FROM stored) AS batches
        ON event_day BETWEEN run_day - 7 AND run_day
    ANTI JOIN stored USING (process_date, datetime_event))
SELECT stored_id + row_number() OVER (ORDER BY process_date, datetime_event) AS id, lacking.*
FROM lacking, highest
