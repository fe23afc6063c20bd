WITH
measured (tipo, value) AS (
    SELECT 'price', price FROM trimmed_items
    UNION ALL SELECT 'freight_value', freight_value FROM trimmed_items
    UNION ALL VALUES ('price', NULL), ('freight_value', NULL)
),
boxes AS (
    SELECT
        tipo,
        quantile_cont(value, [0.25, 0.5, 0.75]) AS q,
        q[1] - 1.5 * (q[3] - q[1]) AS low,
        q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM measured
    GROUP BY tipo
)
SELECT
    tipo,
    count(value) AS total,
    q[1]::DOUBLE AS q1,
    q[2]::DOUBLE AS median,
    q[3]::DOUBLE AS q3,
    least(min(value) FILTER (value >= low), q[1])::DOUBLE AS whisker_low,
    greatest(max(value) FILTER (value <= high), q[3])::DOUBLE AS whisker_high,
    count(*) FILTER (value NOT BETWEEN low AND high) AS outliers
FROM measured JOIN boxes USING (tipo)
GROUP BY tipo, q
