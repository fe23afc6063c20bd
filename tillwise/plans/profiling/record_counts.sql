SELECT table_name AS tabela, count(column_name) // len(any_value(names)) AS total_registros
FROM layouts LEFT JOIN cells USING (table_name)
GROUP BY table_name
