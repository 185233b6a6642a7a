SELECT analysis_id, datetime_event, date_event FROM shaped
