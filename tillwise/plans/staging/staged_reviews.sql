SELECT
    review_id,
    order_id,
    review_score::INT AS review_score,
    coalesce(COLUMNS('^review_comment_'), 'no comment'),
    try_strptime(
        regexp_extract(COLUMNS('_(date|timestamp)$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
        '%Y-%m-%d %H:%M:%S'
    )
FROM valid_reviews
WHERE review_id IS NOT NULL
