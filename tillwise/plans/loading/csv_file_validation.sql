SELECT
    file_name,
    target_table,
    quoting_ok,
    if(quoting_ok, lines[1] IS NOT DISTINCT FROM names, NULL) AS header_matches,
    if(quoting_ok, len(misfits), NULL) AS records,
    if(quoting_ok, len([misfit FOR misfit IN misfits IF misfit]), NULL) AS bad_records,
    if(quoting_ok, list_position(misfits, true), NULL)::BIGINT AS first_bad_record,
    loadable
FROM files
