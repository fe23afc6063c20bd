SELECT
    table_name,
    column_name,
    count(cells.column_name) AS total,
    count(value) AS filled,
    total - filled AS nulls
FROM raw_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
