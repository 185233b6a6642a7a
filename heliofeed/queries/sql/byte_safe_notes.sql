SELECT analysis_id, note[:chars] AS note_cut, strlen(note_cut)::INT AS note_bytes,
    (length(note) - length(note_cut))::INT AS chars_lost, strlen(note[:255]) > 256 AS byte_limited
FROM (
    SELECT analysis_id, note, if(strlen(note[:255]) <= 256, 255,
        list_max([n FOR n IN range(64, 256) IF strlen(note[:n]) <= 256])) AS chars
    FROM analyses WHERE note IS NOT NULL)
