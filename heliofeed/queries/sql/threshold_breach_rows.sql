SELECT id, rule, process_date, datetime_event, associatedCMEID, observed,
    observed - threshold::DOUBLE AS excess
FROM stored_breaches
