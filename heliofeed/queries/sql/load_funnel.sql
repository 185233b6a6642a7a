SELECT process_date, count(analysis_id) AS in_window,
    count(*) FILTER (isMostAccurate) AS most_accurate,
    count(*) FILTER (isMostAccurate AND speed >= 500 AND NOT isnan(speed)) AS fast_enough,
    count(*) FILTER (is_wanted) AS wide_enough,
    count(*) FILTER (is_wanted AND is_valid) AS valid_rows,
    count(*) FILTER (is_wanted AND is_valid AND is_complete) AS complete_rows,
    count(DISTINCT time21_5) FILTER (is_wanted AND is_valid AND is_complete) AS loaded
FROM sundays LEFT JOIN archive ON event_day BETWEEN run_day - 7 AND run_day
GROUP BY process_date
