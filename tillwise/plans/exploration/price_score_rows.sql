SELECT price, review_score, product_category_name, freight_value FROM scored_items
