WITH verdicts (table_name, row_id, warehouse_id, rules) AS (
    SELECT 'categories', category_id, 0::BIGINT,
           MAP {'categories_name_not_blank': trim(name, ' ') <> ''}
    FROM categories
    UNION ALL
    SELECT 'warehouses', warehouse_id, 0,
           MAP {'warehouses_code_format': regexp_full_match(code, '[A-Z0-9]{2,10}'),
                'warehouses_name_not_blank': trim(name, ' ') <> '',
                'warehouses_country_code_format': regexp_full_match(country_code, '[A-Z]{2}')}
    FROM warehouses
    UNION ALL
    SELECT 'products', product_id, 0,
           MAP {'products_sku_format': regexp_full_match(sku, '[A-Z0-9]+(-[A-Z0-9]+)*'),
                'products_name_not_blank': trim(name, ' ') <> '',
                'products_price_non_negative': price >= 0}
    FROM products
    UNION ALL
    SELECT 'customers', customer_id, 0,
           MAP {'customers_email_format':
                    regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+'),
                'customers_first_name_not_blank': trim(first_name, ' ') <> '',
                'customers_last_name_not_blank': trim(last_name, ' ') <> ''}
    FROM customers
    UNION ALL
    SELECT 'inventory', product_id, warehouse_id,
           MAP {'inventory_on_hand_non_negative': quantity_on_hand >= 0,
                'inventory_reserved_non_negative': quantity_reserved >= 0,
                'inventory_reserved_within_on_hand': quantity_reserved <= quantity_on_hand}
    FROM inventory
    UNION ALL
    SELECT 'shop_orders', order_id, 0,
           MAP {'orders_status_valid':
                    status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled'),
                'orders_total_amount_non_negative': total_amount >= 0}
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', order_item_id, 0,
           MAP {'order_items_quantity_positive': quantity >= 1,
                'order_items_unit_price_non_negative': unit_price >= 0}
    FROM order_items
    UNION ALL
    SELECT 'order_status_history', history_id, 0,
           MAP {'order_status_history_status_changed': coalesce(old_status <> new_status, true)}
    FROM order_status_history
), listed AS (
    SELECT *, unnest(map_keys(rules)) AS constraint_name, unnest(map_values(rules)) AS holds
    FROM verdicts
)
SELECT constraint_name, table_name, row_id, warehouse_id FROM listed WHERE NOT holds
