-- Terms that the statements in this folder share. Each statement is appended to this list.
WITH
-- Every archive row with its parsed time and the verdicts of a load's checks.
archive AS (
    SELECT *, event_time::DATE AS event_day,
        coalesce(isMostAccurate AND speed >= 500 AND NOT isnan(speed)
            AND halfAngle >= 30 AND NOT isnan(halfAngle), false) AS is_wanted,
        event_time IS NOT NULL AND type IS NOT NULL AND isMostAccurate IS NOT NULL
            AND latitude + longitude + halfAngle + speed IS NOT NULL
            AND greatest(length(type), length(catalog), length(link), length(associatedCMEID)) <= 256
            AS is_valid,
        concat_ws(',',
            if(time21_5 IS NULL, 'time21_5', NULL), if(type IS NULL, 'type', NULL),
            if(catalog IS NULL, 'catalog', NULL), if(note IS NULL, 'note', NULL),
            if(link IS NULL, 'link', NULL), if(isMostAccurate IS NULL, 'isMostAccurate', NULL),
            if(associatedCMEID IS NULL, 'associatedCMEID', NULL),
            if(isnan(latitude) IS NOT FALSE, 'latitude', NULL),
            if(isnan(longitude) IS NOT FALSE, 'longitude', NULL),
            if(isnan(halfAngle) IS NOT FALSE, 'halfAngle', NULL),
            if(isnan(speed) IS NOT FALSE, 'speed', NULL)) AS missing_fields,
        missing_fields = '' AS is_complete
    FROM (
        SELECT *, if(regexp_full_match(time21_5, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?Z')
            AND time21_5 >= '0001', try_strptime(time21_5, '%Y-%m-%dT%H:%MZ'), NULL) AS event_time
        FROM ejection_analyses)
),
analyses AS (SELECT DISTINCT ON (analysis_id) * FROM archive),
-- Every archive row in the shape of the warehouse table.
shaped AS (
    SELECT time21_5 AS datetime_event, type AS type_event, catalog AS catalog_event,
        event_day::VARCHAR AS date_event, strftime(event_time, '%H:%M:%S') AS time_event,
        note[:255] AS note, link, isMostAccurate, associatedCMEID,
        latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
        halfAngle::DOUBLE AS halfAngle, speed::DOUBLE AS speed,
        analysis_id, uploaded_at, event_day, is_wanted AND is_valid AND is_complete AS is_loadable
    FROM archive
),
-- The record that a load keeps for each time text.
best AS (
    SELECT * EXCLUDE (analysis_id, uploaded_at, is_loadable) FROM shaped WHERE is_loadable
    QUALIFY row_number() OVER (PARTITION BY datetime_event ORDER BY (speed, halfAngle, type_event,
        catalog_event, note, link, isMostAccurate, associatedCMEID, latitude, longitude) DESC) = 1
),
sundays AS (
    SELECT day::DATE AS run_day, day::DATE::VARCHAR AS process_date
    FROM generate_series(DATE '2023-07-16', DATE '2026-07-05', INTERVAL 7 DAY) AS series(day)
),
weekly_batches AS (
    SELECT best.* EXCLUDE (event_day), process_date
    FROM best JOIN sundays ON event_day BETWEEN run_day - 7 AND run_day
),
-- Every stored row with its parsed time and run date.
stored AS (
    SELECT *,
        if(regexp_full_match(datetime_event, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?Z')
            AND datetime_event >= '0001', try_strptime(datetime_event, '%Y-%m-%dT%H:%MZ'), NULL)
            AS event_time,
        if(regexp_full_match(process_date, '\d{4}-\d\d?-\d\d?') AND process_date >= '0001',
            try_strptime(process_date, '%Y-%m-%d')::DATE, NULL) AS run_day
    FROM stored_ejections
),
highest AS (SELECT coalesce(max(id), 0) AS stored_id FROM stored_ejections),
ejections AS (
    SELECT *, if(longitude = 180, -180, try_cast(floor(longitude / 30) * 30 AS INT)) AS sector
    FROM stored WHERE associatedCMEID <> ''
    QUALIFY row_number() OVER (PARTITION BY associatedCMEID ORDER BY id DESC) = 1
),
runs AS (
    SELECT *, CASE
            WHEN requested_date IS NULL THEN triggered_at::DATE
            WHEN regexp_full_match(requested_date, '\d{4}-\d\d?-\d\d?') AND requested_date >= '0001'
            THEN try_strptime(requested_date, '%Y-%m-%d')::DATE END AS run_day,
        run_day::VARCHAR AS process_date
    FROM run_requests
),
-- Each response once, with its elements if it is an answered array.
pages AS (
    SELECT DISTINCT ON (response_id) *, strftime(fetched_at, '%Y-%m') AS month,
        if(status_code = 200 AND try(json_type(body)) = 'ARRAY', body, NULL)::JSON -> '$[*]' AS items
    FROM feed_responses
),
elements AS (
    SELECT response_id, run_id, month, (generate_subscripts(items, 1) - 1)::INT AS position,
        coalesce(unnest(items), 'null') AS element
    FROM pages
),
records AS (
    SELECT * EXCLUDE (fault), fault[1] AS reason, fault[2] AS field_name FROM (
        SELECT *, element ->> 'time21_5' AS time21_5, element ->> 'type' AS type,
            element ->> 'catalog' AS catalog, element ->> 'note' AS note, element ->> 'link' AS link,
            try_cast(element ->> 'isMostAccurate' AS BOOLEAN) AS isMostAccurate,
            element ->> 'associatedCMEID' AS associatedCMEID,
            try_cast(element ->> 'latitude' AS FLOAT) AS latitude,
            try_cast(element ->> 'longitude' AS FLOAT) AS longitude,
            try_cast(element ->> 'halfAngle' AS FLOAT) AS halfAngle,
            try_cast(element ->> 'speed' AS FLOAT) AS speed,
            if(regexp_full_match(time21_5, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?Z') AND time21_5 >= '0001',
                try_strptime(time21_5, '%Y-%m-%dT%H:%MZ'), NULL) AS event_time,
            ['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'] AS numeric_types,
            CASE
                WHEN json_type(element) <> 'OBJECT' THEN ['not_object', NULL]
                WHEN json_type(element, 'isMostAccurate') NOT IN ('NULL', 'BOOLEAN')
                    THEN ['wrong_type', 'isMostAccurate']
                WHEN json_type(element, 'latitude') NOT IN numeric_types THEN ['wrong_type', 'latitude']
                WHEN json_type(element, 'longitude') NOT IN numeric_types THEN ['wrong_type', 'longitude']
                WHEN json_type(element, 'halfAngle') NOT IN numeric_types THEN ['wrong_type', 'halfAngle']
                WHEN json_type(element, 'speed') NOT IN numeric_types THEN ['wrong_type', 'speed']
                WHEN time21_5 IS NULL THEN ['missing_required', 'time21_5']
                WHEN type IS NULL THEN ['missing_required', 'type']
                WHEN isMostAccurate IS NULL THEN ['missing_required', 'isMostAccurate']
                WHEN latitude IS NULL THEN ['missing_required', 'latitude']
                WHEN longitude IS NULL THEN ['missing_required', 'longitude']
                WHEN halfAngle IS NULL THEN ['missing_required', 'halfAngle']
                WHEN speed IS NULL THEN ['missing_required', 'speed']
                WHEN event_time IS NULL THEN ['bad_time', 'time21_5']
                WHEN length(type) > 256 THEN ['too_long', 'type']
                WHEN length(catalog) > 256 THEN ['too_long', 'catalog']
                WHEN length(link) > 256 THEN ['too_long', 'link']
                WHEN length(associatedCMEID) > 256 THEN ['too_long', 'associatedCMEID']
            END AS fault
        FROM elements)
),
causes AS (
    SELECT run_id, process_date, CASE
            WHEN run_day IS NULL THEN 'bad_date'
            WHEN run_id NOT IN (SELECT run_id FROM pages) THEN 'no_response'
            WHEN run_id IN (SELECT run_id FROM pages WHERE status_code IS DISTINCT FROM 200)
                THEN 'bad_status'
            WHEN run_id IN (SELECT run_id FROM pages WHERE items IS NULL) THEN 'bad_body'
            WHEN run_id IN (SELECT run_id FROM records WHERE reason IS NOT NULL) THEN 'bad_record'
        END AS cause
    FROM runs
),
outcomes AS (
    SELECT *, if(cause IS NULL, '[OK] ETL finished successfully', '[ERROR] ETL') AS subject
    FROM causes
),
-- The batch of every successful run.
run_batches AS (
    SELECT run_id, time21_5 AS datetime_event, type AS type_event, catalog AS catalog_event,
        event_time::DATE::VARCHAR AS date_event, strftime(event_time, '%H:%M:%S') AS time_event,
        note[:255] AS note, link, isMostAccurate, associatedCMEID,
        latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
        halfAngle::DOUBLE AS halfAngle, speed::DOUBLE AS speed, process_date
    FROM records JOIN outcomes USING (run_id)
    WHERE cause IS NULL AND catalog || note || link || associatedCMEID IS NOT NULL
        AND NOT (isnan(latitude) OR isnan(longitude) OR isnan(halfAngle) OR isnan(speed))
    QUALIFY row_number() OVER (PARTITION BY run_id, time21_5 ORDER BY (speed, halfAngle, type,
        catalog, note[:255], link, isMostAccurate, associatedCMEID, latitude, longitude) DESC) = 1
),
-- The table that results if every date gets the batch of its latest successful run.
latest_batches AS (
    SELECT row_number() OVER (ORDER BY process_date, datetime_event) AS id, * EXCLUDE (run_id)
    FROM run_batches
    WHERE run_id IN (SELECT max(run_id) FROM outcomes WHERE cause IS NULL GROUP BY process_date)
),
limits(rule, threshold, label, subject) AS (
    VALUES ('speed', '1500', 'Max speed', 'ETL MAX SPEED EXCEEDED'),
        ('halfAngle', '50', 'Max half angle', 'ETL MAX HALF ANGLE EXCEEDED')
),
run_alerts AS (
    SELECT run_id, process_date, rule, threshold, count(*) AS n, subject,
        format('{} of {} exceeded for {} record(s)', any_value(label), threshold, count(*)) AS body
    FROM run_batches JOIN limits ON if(rule = 'speed', speed, halfAngle) > threshold::DOUBLE
    GROUP BY run_id, process_date, rule, threshold, subject
),
stored_breaches AS (
    SELECT *
    FROM (
        SELECT *, unnest(['speed', 'halfAngle']) AS rule, unnest([speed, halfAngle]) AS observed
        FROM stored_ejections)
    JOIN limits USING (rule)
    WHERE observed > threshold::DOUBLE AND NOT isnan(observed)
),
stored_alerts AS (
    SELECT process_date, rule, threshold, count(*) AS n, subject,
        format('{} of {} exceeded for {} record(s)', any_value(label), threshold, count(*)) AS body
    FROM stored_breaches GROUP BY process_date, rule, threshold, subject
)
