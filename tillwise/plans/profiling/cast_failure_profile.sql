WITH
typed_columns AS (
    SELECT *, CASE
        WHEN regexp_matches(column_name, '^price$|_(lat|lng|value|g|cm)$') THEN 'number'
        WHEN regexp_matches(column_name, '_(item_id|sequential|installments|score|lenght|qty)$')
            THEN 'integer'
        WHEN regexp_matches(column_name, '_(date|timestamp|at)$') THEN 'time'
    END AS target_type
    FROM raw_columns
    WHERE target_type IS NOT NULL
),
counted AS (
    SELECT *, count(value) AS copies, CASE target_type
        WHEN 'number' THEN NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
        WHEN 'integer' THEN NOT regexp_full_match(value, '[0-9]{1,9}')
        ELSE try_strptime(value, '%Y-%m-%d %H:%M:%S')::VARCHAR IS DISTINCT FROM value
    END AS fails
    FROM typed_columns LEFT JOIN cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    target_type,
    sum(copies)::BIGINT AS filled,
    coalesce(sum(copies) FILTER (fails), 0)::BIGINT AS failures,
    first(value ORDER BY copies DESC, value) FILTER (fails) AS top_failure
FROM counted
GROUP BY ALL
