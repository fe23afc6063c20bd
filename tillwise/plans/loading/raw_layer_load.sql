WITH loaded_cells AS (SELECT table_name, unnest(fields) AS value FROM loaded)
SELECT
    table_name,
    (SELECT count(*) FROM files WHERE table_name = t.table_name AND loadable) AS files_loaded,
    (SELECT count(*) FROM files WHERE table_name = t.table_name AND NOT loadable) AS files_refused,
    (SELECT count(*) FROM loaded WHERE table_name = t.table_name) AS row_count,
    (SELECT count(*) - count(value) FROM loaded_cells WHERE table_name = t.table_name)
        AS null_cells,
    (SELECT coalesce(sum(length(value)), 0) FROM loaded_cells WHERE table_name = t.table_name)
        ::BIGINT AS total_chars
FROM layouts t
