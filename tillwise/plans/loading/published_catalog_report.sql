SELECT *, row_number() OVER (ORDER BY total DESC, tabela)::INT AS size_rank
FROM (
    SELECT
        table_name AS tabela,
        array_to_string(names, ',') AS column_names,
        count(column_name) // len(names) AS total
    FROM layouts LEFT JOIN cells USING (table_name)
    GROUP BY table_name, names
)
