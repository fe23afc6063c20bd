SELECT
    order_id,
    try_cast(regexp_extract(payment_sequential, '^[0-9]{1,9}$') AS INT) AS payment_sequential,
    payment_type,
    try_cast(regexp_extract(payment_installments, '^[0-9]{1,9}$') AS INT) AS payment_installments,
    payment_value::DOUBLE AS payment_value
FROM defined_payments
