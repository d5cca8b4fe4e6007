-- The sets of products that enough baskets contain, grown one product at a time.
WITH RECURSIVE
    items AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, session_id) AS basket, product_id
        FROM silver_events WHERE event_type = 'purchase' AND session_id IS NOT NULL
    ),
    needed AS (SELECT greatest(2, ceil(max(basket) / 2000)) FROM items),
    occurrences(basket, product_ids) AS (
        SELECT DISTINCT basket, []::VARCHAR[] FROM items
        UNION ALL
        SELECT basket, list_append(product_ids, product_id) AS grown
        FROM occurrences JOIN items USING (basket)
        WHERE coalesce(product_id > product_ids[-1], true)
        QUALIFY count(*) OVER (PARTITION BY grown) >= (FROM needed)
    )
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS basket_count,
       count(*) / (SELECT max(basket) FROM items) AS support
FROM occurrences
WHERE product_ids <> []
GROUP BY product_ids
