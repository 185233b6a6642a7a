SELECT *, count(*) OVER (PARTITION BY process_date) AS batch_rows
FROM stored_ejections
QUALIFY row_number() OVER (PARTITION BY process_date ORDER BY id) <= 20
