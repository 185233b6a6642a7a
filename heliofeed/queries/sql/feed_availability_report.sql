SELECT month,
    CASE WHEN status_code IS NULL THEN 'no_answer' WHEN status_code <> 200 THEN 'http_' || status_code
        WHEN items IS NULL THEN 'bad_body' WHEN len(items) = 0 THEN 'empty' ELSE 'records'
        END AS outcome,
    count(*) AS responses, count(DISTINCT run_id) AS runs,
    coalesce(sum(len(items)), 0)::BIGINT AS elements,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM pages
GROUP BY month, outcome
