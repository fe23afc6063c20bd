WITH
extent AS (
    SELECT
        if(min(price) = max(price), 0.5, 0) AS margin,
        min(price) - margin AS low,
        max(price) + margin - low AS span
    FROM trimmed_items
    HAVING count(*) > 0
),
-- Edges are kept as 50 times their value, which is exact.
bins AS (
    SELECT bin, 50 * low + (bin - 1) * span AS starts, 50 * low + bin * span AS ends
    FROM (SELECT *, unnest(generate_series(1, 50))::TINYINT AS bin FROM extent)
)
SELECT
    bin::INT AS bin,
    starts::DOUBLE / 50 AS lower_edge,
    ends::DOUBLE / 50 AS upper_edge,
    count(price) AS total
FROM bins LEFT JOIN trimmed_items ON 50 * price >= starts AND (50 * price < ends OR bin = 50)
GROUP BY ALL
