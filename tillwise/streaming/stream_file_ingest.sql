SELECT
    target_table,
    arrived_at::DATE AS arrival_date,
    count(DISTINCT file_name) FILTER (loadable) AS files_loaded,
    count(DISTINCT file_name) FILTER (NOT loadable) AS files_refused,
    count(fields) AS rows_loaded,
    coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS null_cells
FROM files LEFT JOIN loaded USING (file_name)
GROUP BY ALL
