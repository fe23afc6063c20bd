SELECT
    order_id,
    order_item_id,
    product_id,
    category,
    COLUMNS(['price', 'lower_fence', 'upper_fence'])::DOUBLE,
    if(price > upper_fence, 'above', if(price < lower_fence, 'below', 'within')) AS flag
FROM sold JOIN fences USING (category)
