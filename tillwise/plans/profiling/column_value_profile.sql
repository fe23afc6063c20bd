WITH counted AS (SELECT *, count(*) AS copies FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT
    table_name,
    column_name,
    count(value) AS distinct_values,
    coalesce(sum(copies) FILTER (regexp_full_match(value, '[ \t\r\n]*')), 0)::BIGINT
        AS blank_values,
    min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length,
    first(value ORDER BY copies DESC, value) AS top_value,
    coalesce(max(copies), 0) AS top_count
FROM raw_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
