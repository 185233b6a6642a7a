SELECT run_id, 'loader@example.org' AS sender, 'duty@example.org' AS recipient, subject,
    'Subject: ' || subject || chr(10) || chr(10) || body AS message
FROM (
    SELECT run_id, subject, body FROM run_alerts
    UNION ALL
    SELECT run_id, subject, 'DAG finished with status: ' || subject FROM outcomes)
