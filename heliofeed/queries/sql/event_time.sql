SELECT analysis_id, datetime_event, time_event FROM shaped
