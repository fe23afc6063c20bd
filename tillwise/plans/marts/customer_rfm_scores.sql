SELECT
    customer_unique_id,
    recency_days,
    frequency,
    spent::DOUBLE AS monetary,
    COLUMNS('_score$')::INT
FROM scored_people
