SELECT DISTINCT ON (analysis_id) * FROM ejection_analyses
