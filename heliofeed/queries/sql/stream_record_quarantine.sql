SELECT run_id, count(*) FILTER (route = 'clean') AS clean_records,
    count(*) FILTER (route = 'rejected') AS rejected_records,
    count(*) FILTER (route = 'bad') AS bad_responses
FROM (
    SELECT run_id, if(reason IS NULL, 'clean', 'rejected') AS route FROM records
    UNION ALL
    SELECT run_id, 'bad' FROM pages WHERE items IS NULL)
GROUP BY run_id
