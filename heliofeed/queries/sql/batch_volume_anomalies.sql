SELECT *, CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN row_count > 1.5 * baseline THEN 'surge'
    WHEN row_count < 0.5 * baseline THEN 'drop' ELSE 'normal' END AS verdict
FROM (
    SELECT process_date, count(*) AS row_count,
        if(count(*) OVER before = 8, median(count(*)) OVER before, NULL) AS baseline
    FROM stored_ejections WHERE process_date IS NOT NULL GROUP BY process_date
    WINDOW before AS (ORDER BY process_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
