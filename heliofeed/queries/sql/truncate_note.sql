SELECT analysis_id, note[:255] AS note FROM ejection_analyses
