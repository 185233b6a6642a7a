SELECT *, '2024-01-14' AS process_date FROM ejection_analyses
